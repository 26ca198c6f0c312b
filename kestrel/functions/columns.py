"""Column expressions for repairing and encoding values. All run inside the JVM and take
part in whole-stage code generation; none needs Python workers."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

# A plain decimal: optional sign, digits with an optional fraction. "28,4" and "1e3" fail.
PLAIN_DECIMAL = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"


def coerce_decimal(col: Column) -> Column:
    """Trimmed text to a double; null when the text is not a plain decimal."""
    t = F.trim(col)
    return F.when(t.rlike(PLAIN_DECIMAL), t.try_cast("double"))


def null_outside(col: Column, lo: float, hi: float) -> Column:
    """The value when it lies in ``[lo, hi]``, else null. Null stays null."""
    return F.when(col.between(F.lit(lo), F.lit(hi)), col)


def outside(col: Column, lo: float, hi: float) -> Column:
    """True when a non-null value lies strictly outside ``[lo, hi]``."""
    return col.isNotNull() & ((col < F.lit(lo)) | (col > F.lit(hi)))


def encode_gender(col: Column) -> Column:
    """Trim, upper-case, first letter: M is 0, F is 1, anything else, empty or null is -1."""
    first = F.substring(F.upper(F.trim(col)), 1, 1)
    return F.when(first == "M", 0).when(first == "F", 1).otherwise(-1).cast("int")


def map_values(col: Column, mapping: Mapping, default) -> Column:
    """Dictionary lookup with a default for unknown values and null."""
    pairs = []
    for k, v in mapping.items():
        pairs += [F.lit(k), F.lit(v)]
    return F.coalesce(F.try_element_at(F.create_map(*pairs), col), F.lit(default))


def indicator(col: Column, value) -> Column:
    """1 when the value equals ``value`` (null gives 0)."""
    return col.eqNullSafe(F.lit(value)).cast("int")


def relu(col: Column) -> Column:
    return F.when(col > 0, col).otherwise(F.lit(0.0))


def sigmoid(col: Column, clip: float = 500.0) -> Column:
    """Logistic function with the input clipped to ``[-clip, clip]``."""
    z = F.least(F.greatest(col, F.lit(-clip)), F.lit(clip))
    return F.lit(1.0) / (F.lit(1.0) + F.exp(-z))


def floor_at_zero(col: Column) -> Column:
    """Negative values become 0; null stays null."""
    return F.when(col < 0, F.lit(0.0)).otherwise(col)
