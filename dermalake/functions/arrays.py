"""Array expressions for class-probability vectors."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def argmax(probability) -> Column:
    """0-based index of the first maximum (ties go to the lower index)."""
    p = _col(probability)
    return (F.array_position(p, F.array_max(p)) - 1).cast("int")


def one_hot(label, k) -> Column:
    """Array of ``k`` doubles with 1.0 at index ``label``."""
    return F.transform(
        F.sequence(F.lit(0), _col(k) - 1),
        lambda i: F.when(i == _col(label), F.lit(1.0)).otherwise(F.lit(0.0)),
    )


def clip(x, lo: float, hi: float) -> Column:
    return F.least(F.greatest(_col(x), F.lit(lo)), F.lit(hi))


def element_at0(arr, index) -> Column:
    """Element at a 0-based index (null when out of range)."""
    return F.try_element_at(_col(arr), _col(index) + 1)
