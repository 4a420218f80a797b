"""Column expressions used across the jobs.

Every helper returns a ``Column`` built from ``pyspark.sql.functions`` so the
work runs inside the JVM.  Date and time helpers compute in UTC from epoch
arithmetic, so results do not depend on the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Salary tiers of the silver people table: (upper bound, label) pairs in
# rising order; anything at or above the last bound, or NULL, is premium.
SALARY_TIERS = ((10000, "budget"), (50000, "mid"))
TOP_TIER = "premium"

# Price labels of the shop events: Premium above this price, else Standard.
PREMIUM_PRICE = 1250

# Multiplier that turns a price into a taxed total.
TAX_RATE = 1.15

_SECONDS_PER_DAY = 86400


def col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def utc_date(ts) -> Column:
    """Calendar date of an instant in UTC, whatever the session zone."""
    seconds = F.unix_seconds(col(ts))
    return F.date_from_unix_date(F.floor(seconds / _SECONDS_PER_DAY).cast("int"))


def utc_month_start(ts) -> Column:
    """First day of the UTC month of an instant."""
    return F.trunc(utc_date(ts), "month")


def utc_midnight(d) -> Column:
    """The instant at 00:00 UTC of a date."""
    return F.timestamp_seconds(F.unix_date(col(d)).cast("long") * _SECONDS_PER_DAY)


def normalized_event_type(c="event_type") -> Column:
    """Event type trimmed of spaces and lower-cased."""
    return F.lower(F.trim(col(c)))


def is_purchase(c="event_type") -> Column:
    """True for purchase events, however the type is spelled or padded."""
    return F.coalesce(normalized_event_type(c) == F.lit("purchase"), F.lit(False))


def full_name(first="firstname", middle="middlename", last="lastname") -> Column:
    """First, middle and last name joined by single spaces.

    ``concat`` is NULL when any part is NULL; an empty part leaves two
    adjacent spaces.  Nothing is trimmed.
    """
    return F.concat(col(first), F.lit(" "), col(middle), F.lit(" "), col(last))


def tier(value, bounds=SALARY_TIERS, otherwise=TOP_TIER) -> Column:
    """Label a number by the first bound it falls below; NULL takes
    ``otherwise``."""
    expr = None
    for bound, label in bounds:
        cond = col(value) < F.lit(bound)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr.otherwise(F.lit(otherwise))


def price_label(price="price", threshold=PREMIUM_PRICE) -> Column:
    """'Premium' above the threshold, 'Standard' otherwise, NULL for NULL."""
    p = col(price)
    return (F.when(p > F.lit(threshold), F.lit("Premium"))
            .when(p.isNotNull(), F.lit("Standard")))


def with_tax(price="price", rate=TAX_RATE) -> Column:
    return col(price) * F.lit(rate)


def first_segment(code="category_code", sep=".") -> Column:
    """Text before the first separator; the whole text if there is none."""
    return F.substring_index(col(code), sep, 1)


def cents(value) -> Column:
    """A money amount as an exact decimal with two places."""
    return col(value).cast("decimal(38,2)")


_NUMBER = r"^-?[0-9]+(\.[0-9]+)?$"
_INTEGER = r"^-?[0-9]+$"
_INSTANT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?Z$"
_DATE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"


def strict_number(text) -> Column:
    """A decimal number written plainly (optional minus, digits, optional
    fraction) after trimming spaces, as a double; anything else is NULL."""
    t = F.trim(col(text))
    return F.when(t.rlike(_NUMBER), t.try_cast("double"))


def strict_integer(text, type_name="bigint") -> Column:
    """Optional minus and digits only, within the range of ``type_name``."""
    t = col(text)
    return F.when(t.rlike(_INTEGER), t.try_cast(type_name))


def utc_instant(text) -> Column:
    """``YYYY-MM-DDTHH:MM:SS[.fff]Z`` as that UTC instant, or a bare
    ``YYYY-MM-DD`` as midnight UTC; other text, and impossible dates, NULL."""
    t = col(text)
    return (F.when(t.rlike(_INSTANT), t.try_cast("timestamp"))
            .when(t.rlike(_DATE), F.concat(t, F.lit("T00:00:00Z")).try_cast("timestamp")))


def trim_to_null(text) -> Column:
    """Remove leading and trailing white space; empty text becomes NULL."""
    t = F.regexp_replace(col(text), r"(?U)^\s+|\s+$", "")
    return F.nullif(t, F.lit(""))


def mask_email(email="email") -> Column:
    """Replace everything before the last '@' with '****'; an address with no
    '@' becomes '****'; NULL stays NULL."""
    e = col(email)
    return (F.when(e.isNull(), F.lit(None).cast("string"))
            .when(e.contains("@"), F.regexp_replace(e, r"(?s)^.*@", "****@"))
            .otherwise(F.lit("****")))


_DELIVERY = r"^events/([0-9]{4}-[0-9]{2}-[0-9]{2})/"
_SLOT = r"^events/([0-9]{4}-[0-9]{2}-[0-9]{2})/([0-9]{2})00-"


def delivery_date(source_file="source_file") -> Column:
    """Date a delivered event file arrived, from ``events/YYYY-MM-DD/...``."""
    d = F.regexp_extract(col(source_file), _DELIVERY, 1)
    return F.nullif(d, F.lit("")).try_cast("date")


def delivery_slot(source_file="source_file") -> Column:
    """Start of the delivery hour, from ``events/YYYY-MM-DD/HH00-...``, UTC."""
    s = col(source_file)
    ok = s.rlike(_SLOT)
    text = F.concat(F.regexp_extract(s, _SLOT, 1), F.lit("T"),
                    F.regexp_extract(s, _SLOT, 2), F.lit(":00:00Z"))
    return F.when(ok, text.try_cast("timestamp"))


def fail_when(condition: Column, message: str) -> Column:
    """A predicate that is true everywhere but stops the job where
    ``condition`` holds; use it in ``filter`` to assert a rule lazily."""
    return F.when(F.coalesce(condition, F.lit(False)), F.raise_error(F.lit(message))).otherwise(F.lit(True))
