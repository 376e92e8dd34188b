"""Training-data operators: deduplication, search, classification, sharding, mixing, tokens.

Nothing else in the library imports this subpackage.
"""
