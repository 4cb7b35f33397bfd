"""Row predicates used by the jobs.  Status comparisons are exact: case,
spaces and Unicode matter, and a NULL status matches nothing."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

OPERATING = "OPERATING"
CLOSED = "CLOSED"


def is_operating(status: str = "status") -> Column:
    return F.coalesce(F.col(status) == F.lit(OPERATING), F.lit(False))


def is_not_closed(status: str = "status") -> Column:
    """Any status other than exactly CLOSED; NULL is dropped."""
    return F.coalesce(F.col(status) != F.lit(CLOSED), F.lit(False))


def has_positive_wait(wait: str = "waitTime") -> Column:
    return F.coalesce(F.col(wait) > 0, F.lit(False))


def ranks_for_table(status: str = "status", wait: str = "waitTime") -> Column:
    """Rows the stored ranking keeps: operating with a positive wait."""
    return is_operating(status) & has_positive_wait(wait)
