"""riskpanel: multi-source event feeds to daily risk panels and models, on Spark.

The package is a set of ``DataFrame -> DataFrame`` operators (``operators``,
``sources``, ``functions``, ``models``), streaming jobs (``streaming``) and
ready-made jobs that read a folder of landed tables (``plans``).
"""

__version__ = "0.2.0"
