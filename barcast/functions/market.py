"""Column expressions for returns, business days and price formatting."""

from pyspark.sql import Column
from pyspark.sql import functions as F

FEATURES = ["open_r", "high_r", "low_r", "close_r", "volume_r"]
PRICE_COLUMNS = ["open", "high", "low", "close", "volume"]


def log_return(x: Column, prev: Column) -> Column:
    """ln(x / prev) as a double; null when either side is null or not above zero."""
    xd, pd_ = x.cast("double"), prev.cast("double")
    return F.when((xd > 0) & (pd_ > 0), F.log(xd / pd_))


def business_day_after(d: Column, h: Column) -> Column:
    """The ``h``-th Monday-to-Friday date after ``d``; holidays are not skipped.

    A weekend ``d`` first rolls to the following Monday and counting starts after it, so a
    Saturday with ``h = 1`` gives Tuesday.
    """
    k = F.weekday(d)  # 0 = Monday .. 6 = Sunday
    start = F.when(k >= 5, F.date_add(d, (F.lit(7) - k).cast("int"))).otherwise(d)
    offset = h + F.lit(2) * F.floor((F.when(k >= 5, 0).otherwise(k) + h) / 5)
    return F.date_add(start, offset.cast("int"))


def round_cents(price: Column) -> Column:
    """Round to cents, halves to even (NumPy's rule): rint(price * 100) / 100."""
    return F.rint(price * 100) / 100
