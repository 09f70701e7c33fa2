"""Time expressions that do not depend on the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def utc_month(ts) -> Column:
    """'yyyy-MM' of an instant in UTC, whatever the session time zone."""
    col = F.col(ts) if isinstance(ts, str) else ts
    return F.date_format(F.convert_timezone(F.current_timezone(), F.lit("UTC"), col.cast("timestamp_ntz")), "yyyy-MM")
