"""Column expressions shared by the operators.  All are built-in Spark functions, so they
stay inside whole-stage code generation."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Price bounds of a stored booking: decimal(8,2) and strictly positive.
MIN_PRICE = "0.01"
MAX_PRICE = "999999.99"
# Token rate charged for an unpaid booking (a hold).
HOLD_RATE = "0.01"
# Days before departure by which a payment must arrive for holds to keep their place.
HOLD_GRACE_DAYS = 7


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def dec(value: str) -> Column:
    """An exact decimal literal."""
    return F.lit(value).cast(f"decimal({len(value.replace('.', '').replace('-', ''))},"
                             f"{len(value.split('.')[1]) if '.' in value else 0})")


def enum_is(c: str | Column, *values: str) -> Column:
    """Fixed-width code comparison: case-sensitive, trailing spaces ignored."""
    return F.rtrim(col(c)).isin(*values)


def text_length(c: str | Column) -> Column:
    """Length in Unicode code points, not counting trailing spaces."""
    return F.char_length(F.rtrim(col(c)))


def as_text(c: str | Column) -> Column:
    return col(c).cast("string")


def key_text(*parts: str | Column) -> Column:
    """Key parts as text joined by ``'|'``."""
    if len(parts) == 1:
        return as_text(parts[0])
    return F.concat_ws("|", *[as_text(p) for p in parts])


def sees_holds(req_paymentdate: str | Column, departure: str | Column) -> Column:
    """Whether a new request must respect stored holds: it is paid, and at least a week
    before departure.  An unpaid request, or one with unknown departure, sees paid
    bookings only."""
    return F.coalesce(
        col(req_paymentdate).isNotNull()
        & (F.date_add(col(req_paymentdate), HOLD_GRACE_DAYS) <= col(departure)),
        F.lit(False))


def price_in_range(price: str | Column) -> Column:
    """A stored booking price must lie in [0.01, 999999.99]; NULL is out of range."""
    p = col(price)
    return F.coalesce((p >= dec(MIN_PRICE)) & (p <= dec(MAX_PRICE)), F.lit(False))


def union_all(frames: Iterable[DataFrame]) -> DataFrame:
    """Union by column name of one or more DataFrames."""
    frames = list(frames)
    out = frames[0]
    for more in frames[1:]:
        out = out.unionByName(more)
    return out
