"""Money arithmetic.

Prices are doubles.  A double sum depends on the order in which rows meet,
which differs between runs, partitions and engines.  ``msum`` adds the values
as decimals with six places, which is exact and order-free, so partial sums
computed on different executors, or summed again at a coarser grain, give the
same result as a single pass.  It takes values below 10**12.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY = "decimal(18,6)"
MONEY_SUM = "decimal(38,6)"


def to_money(x) -> Column:
    """A double as an exact six-place decimal (half away from zero)."""
    return F.col(x).cast(MONEY) if isinstance(x, str) else x.cast(MONEY)


def msum_exact(x) -> Column:
    """Sum of a money column as a decimal; combine partial results with ``resum``."""
    return F.sum(to_money(x))


def resum(x) -> Column:
    """Sum of decimal partial sums, still exact."""
    col = F.col(x) if isinstance(x, str) else x
    return F.sum(col).cast(MONEY_SUM)


def as_double(x) -> Column:
    col = F.col(x) if isinstance(x, str) else x
    return col.cast("double")


def msum(x) -> Column:
    """Exact sum of a money column, returned as a double; NULL terms are skipped."""
    return as_double(msum_exact(x))


def safe_divide(a, b) -> Column:
    """Float division that gives NULL for a zero or NULL divisor."""
    a = F.col(a) if isinstance(a, str) else a
    b = F.col(b) if isinstance(b, str) else b
    return F.try_divide(a.cast("double"), b.cast("double"))


def round_half_up(x, places: int = 0) -> Column:
    """Round half away from zero, on the decimal value rather than the double."""
    col = F.col(x) if isinstance(x, str) else x
    return F.round(col.cast("decimal(38,10)"), places)


def line_price(quantity, unit_price, discount_pct) -> Column:
    """A line's charged price: quantity x unit price x (1 - discount), unrounded."""
    q, u, d = (F.col(c) if isinstance(c, str) else c for c in (quantity, unit_price, discount_pct))
    return q * u * (1 - d)
