"""Column expressions shared by the layers and analyses.

Everything here is a built-in Spark expression, so it runs inside whole-stage
codegen with no Python in the row path.  Values that arrive untrusted are
handled with ``try_cast`` / ``get`` / integer arithmetic, so ANSI mode never
raises on dirty input.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# The three funnel steps kept by the raw layer, case-sensitive.
FUNNEL_EVENTS = ("view", "cart", "purchase")

# Users at or below this id are test or junk accounts.
USER_FLOOR = 100000

# Header text a landing file repeats as data when files are concatenated.
HEADER_TIME = "event_time"

# Money is summed exactly as decimal; prices carry at most a few decimals.
MONEY = T.DecimalType(24, 6)

# Unit price bands: (label, upper bound, exclusive); the last band is open-ended.
PRICE_BANDS = [
    ("under_10", 10),
    ("10_50", 50),
    ("50_200", 200),
    ("200_1000", 1000),
    ("1000_plus", None),
]

_TIME_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}$"
_DAY_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def day_of(event_time: str | Column = "event_time") -> Column:
    """The ``dt`` partition value: the first 10 characters of the raw time."""
    return F.substring(col(event_time), 1, 10)


def event_ts(event_time: str | Column = "event_time") -> Column:
    """Raw time text to a zone-less timestamp, NULL when it does not read.

    One trailing `` UTC`` is dropped; ``yyyy-MM-dd HH:mm:ss`` or the ``T``
    form is accepted, anything else (month 13, missing seconds) gives NULL.
    The result is ``timestamp_ntz``, so the session time zone never shifts it.
    """
    text = F.regexp_replace(col(event_time), " UTC$", "")
    return F.when(text.rlike(_TIME_TEXT), text.try_cast(T.TimestampNTZType()))


def category_levels(code: str | Column = "category_code") -> list[Column]:
    """First three dot-separated parts of a category code.

    Missing parts are NULL, empty parts stay empty strings, further parts are
    dropped, and a NULL code gives three NULLs.
    """
    parts = F.split(col(code), "[.]", -1)
    return [F.get(parts, i) for i in range(3)]


def category_depth(code: str | Column = "category_code") -> Column:
    """Number of dot-separated parts, empty ones included; 0 for NULL."""
    return F.coalesce(F.array_size(F.split(col(code), "[.]", -1)), F.lit(0)).cast("int")


def brand_label(brand: str | Column = "brand") -> Column:
    """Brand trimmed of spaces and lower-cased; NULL or blank becomes 'unknown'."""
    b = F.lower(F.btrim(col(brand), F.lit(" ")))
    return F.when(b.isNull() | (b == ""), F.lit("unknown")).otherwise(b)


def money(price: str | Column = "price") -> Column:
    """A price as an exact decimal taken from its shortest decimal form; NULL
    from 10^18 on, where :func:`huge_price` has it."""
    return col(price).try_cast(MONEY)


def huge_price(price: str | Column = "price") -> Column:
    """A price that does not fit :func:`money`, as a double; else NULL."""
    return F.when(money(price).isNull(), col(price).cast("double"))


def money_total(exact: str | Column, huge: str | Column) -> Column:
    """One double from the sums of :func:`money` and of :func:`huge_price`, 0.0
    when there are none.  Without huge prices the sum is exact."""
    return F.coalesce(col(exact).cast("double"), F.lit(0.0)) + F.coalesce(col(huge), F.lit(0.0))


def money_sum(price: str | Column, condition: Column | None = None) -> Column:
    """Sum of prices (optionally only where ``condition``) as a double, added up
    as exact decimals; 0.0 when there are none."""
    price = col(price) if condition is None else F.when(condition, col(price))
    return money_total(F.sum(money(price)), F.sum(huge_price(price)))


def ratio_half_up(numerator: str | Column, denominator: str | Column, places: int) -> Column:
    """``numerator / denominator`` rounded half up to ``places`` decimals.

    Both inputs are non-negative counts.  The rounding is done in exact integer
    arithmetic, so ties such as 201 / 200 = 1.005 go up; a zero or NULL
    denominator gives NULL.
    """
    n = col(numerator).cast("long")
    d = col(denominator).cast("long")
    scale = 10**places
    total = n * (2 * scale) + d
    rounded = (total - total % (d * 2)) / (d * 2)
    return F.when(d > 0, rounded / F.lit(float(scale)))


def as_date(text: str | Column) -> Column:
    """``yyyy-MM-dd`` text to a date, NULL when it is not a real date."""
    c = col(text)
    return F.when(c.rlike(_DAY_TEXT), c.try_cast(T.DateType()))


def price_band(price: str | Column = "price") -> Column:
    """The unit price band of a price; NULL for a NULL price."""
    p = col(price)
    expr = None
    for label, upper in PRICE_BANDS:
        cond = p.isNotNull() if upper is None else p < upper
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr


def seconds_between(start: str | Column, end: str | Column) -> Column:
    """Whole seconds from ``start`` to ``end`` (zone-less timestamps)."""
    return F.timestamp_diff("SECOND", col(start), col(end))


def is_event(event_type: str) -> Column:
    """True for rows of the given event type (exact match)."""
    return F.col("event_type") == F.lit(event_type)
