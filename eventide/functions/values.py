"""Value rules shared by several jobs: money sums, payment types, tips."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def tip_sum(tip="tip", zero_when_empty: bool = True) -> Column:
    """Sum of non-null tips as double (tips are whole floats, so the sum is exact)."""
    s = F.sum(F.col(tip).cast("double"))
    return F.coalesce(s, F.lit(0.0)) if zero_when_empty else s


def money_sum(amount="amount", zero_when_empty: bool = False) -> Column:
    """Order-independent sum of two-decimal amounts: added as decimal, returned as double."""
    s = F.sum(F.col(amount).cast("decimal(18,2)")).cast("double")
    return F.coalesce(s, F.lit(0.0)) if zero_when_empty else s


def payment_type_norm(c="payment_type") -> Column:
    """Payment type trimmed of spaces and upper-cased (`` Cash`` becomes ``CASH``)."""
    return F.upper(F.trim(F.col(c)))
