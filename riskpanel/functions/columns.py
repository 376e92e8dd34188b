"""Column expressions shared by the operators (all JVM-side, no Python per row)."""

from __future__ import annotations

import re
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def only_json(text: str | Column, schema) -> Column:
    """The one JSON value that a text consists of; anything before or after it gives null.

    ``from_json`` stops after the first value.  Inside brackets, a second value or other text
    makes the array longer or invalid.  Single quotes and NaN, which Spark allows, are no JSON.
    """
    values = F.from_json(F.concat(F.lit("["), col(text), F.lit("]")), T.ArrayType(schema),
                         {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"})
    return F.when(F.size(values) == 1, F.get(values, 0))


def strip(c: str | Column) -> Column:
    """Remove surrounding white space of any kind (Spark's trim only removes spaces)."""
    return F.regexp_replace(col(c), r"(?U)^\s+|\s+$", "")


def nan_to_null(c: str | Column) -> Column:
    """Missing is NULL, never NaN."""
    x = col(c)
    return F.when(~F.isnan(x), x)


def yyyymmdd_to_date(c: str | Column) -> Column:
    """An integer or text yyyyMMdd day as a date; impossible days give null."""
    return F.try_to_date(F.lpad(col(c).cast("string"), 8, "0"), "yyyyMMdd")


def text_to_double(c: str | Column) -> Column:
    """Text as double; empty or unparseable text gives null, and so does NaN."""
    return nan_to_null(col(c).try_cast("double"))


def text_to_long(c: str | Column) -> Column:
    """Text as a whole number through double, so '3.0' reads as 3; unparseable gives null."""
    d = text_to_double(c)
    return F.when(d == F.floor(d), d).try_cast("long")


def text_to_int(c: str | Column) -> Column:
    return text_to_long(c).try_cast("int")


def any_substring(c: str | Column, words: Iterable[str]) -> Column:
    """Case-insensitive substring test for any of the words; null never matches."""
    words = [w for w in words if w]
    if not words:
        return F.lit(False)
    pattern = "(?iu)(" + "|".join(re.escape(w) for w in words) + ")"
    return F.coalesce(col(c).rlike(pattern), F.lit(False))


def in_box(lat: str | Column, lon: str | Column, box) -> Column:
    """Inclusive box test; null coordinates fail."""
    _, lat_min, lat_max, lon_min, lon_max = box
    return F.coalesce(
        col(lat).between(lat_min, lat_max) & col(lon).between(lon_min, lon_max), F.lit(False)
    )


def utc_date(c: str | Column) -> Column:
    """The UTC calendar day of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(col(c)) / 86400).cast("int"))
