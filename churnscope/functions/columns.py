"""Column expressions shared by the operators.

All of these are built from ``pyspark.sql.functions`` so they stay inside
whole-stage code generation; none of them calls back into Python.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

EARTH_RADIUS_KM = 6371.0
SEED = 42
_TWO_POW_52 = float(2**52)


def as_col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def hash_uniform(tag: str, key: str | Column, seed: int = SEED) -> Column:
    """Reproducible uniform number in [0, 1) from a tag and a key.

    The first 13 hex digits of md5('<seed>:<tag>:<key>') read as an integer
    and divided by 2^52. It depends only on the key, never on partitioning or
    row order, so every sampling operator gives the same rows on any cluster.
    """
    text = F.concat(F.lit(f"{seed}:{tag}:"), as_col(key).cast("string"))
    return F.conv(F.substring(F.md5(text), 1, 13), 16, 10).cast("long") / F.lit(_TWO_POW_52)


def is_yes(c: str | Column, positive: str = "Yes") -> Column:
    """1 when the value is exactly ``positive``, else 0 (null included)."""
    return as_col(c).eqNullSafe(F.lit(positive)).cast("int")


def not_equal_keep_null(c: str | Column, value) -> Column:
    """``c != value`` where a null ``c`` counts as different (it is kept)."""
    return ~as_col(c).eqNullSafe(F.lit(value))


def is_blank(c: str | Column) -> Column:
    """True for non-null text that is empty or only white space."""
    # Most text begins with a printable character; only the rest needs the pattern.
    return ~F.ascii(as_col(c)).between(33, 126) & as_col(c).rlike(r"^\s*$")


def null_or_blank(c: str | Column) -> Column:
    return as_col(c).isNull() | is_blank(c)


def blank_to_null(c: str | Column) -> Column:
    """Null for null, empty or white-space text; the text otherwise."""
    return F.when(null_or_blank(c), F.lit(None).cast("string")).otherwise(as_col(c))


PLAIN_NUMBER = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)$"


def parse_plain_number(c: str | Column, dtype: str = "decimal(10,2)", drop_commas: bool = False) -> Column:
    """Text to a number when it is a plain decimal literal, else null.

    Surrounding spaces are removed; with ``drop_commas`` thousands commas
    are removed first. Text such as '-', '', 'n/a' or '250,000+' gives null.
    """
    text = F.trim(as_col(c))
    if drop_commas:
        text = F.regexp_replace(text, ",", "")
    return F.when(text.rlike(PLAIN_NUMBER), text.try_cast(dtype))


def is_number_text(c: str | Column) -> Column:
    """True for text that is a plain number after trimming spaces."""
    return F.trim(as_col(c)).rlike(PLAIN_NUMBER)


def to_double(c: str | Column) -> Column:
    """Text parsed as a number (surrounding spaces allowed), null when unparsable."""
    return F.trim(as_col(c)).try_cast("double")


def haversine_km(lat1: Column, lon1: Column, lat2: Column, lon2: Column) -> Column:
    """Great-circle distance in km on a sphere of radius 6371 km."""
    p1, p2 = F.radians(lat1), F.radians(lat2)
    dlat = p2 - p1
    dlon = F.radians(lon2) - F.radians(lon1)
    a = F.pow(F.sin(dlat / 2), 2) + F.cos(p1) * F.cos(p2) * F.pow(F.sin(dlon / 2), 2)
    a = F.least(F.greatest(a, F.lit(0.0)), F.lit(1.0))
    return F.lit(2 * EARTH_RADIUS_KM) * F.asin(F.sqrt(a))


def unit_vector(lat: Column, lon: Column) -> tuple[Column, Column, Column]:
    """3-D unit vector of a point on the sphere."""
    p, l = F.radians(lat), F.radians(lon)
    return F.cos(p) * F.cos(l), F.cos(p) * F.sin(l), F.sin(p)


def safe_ratio(num: Column, den: Column, default=0.0) -> Column:
    """num / den, or ``default`` when den is 0 or null."""
    return F.when(den.isNull() | (den == 0), F.lit(default)).otherwise(num / den)
