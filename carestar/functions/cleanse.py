"""Column -> Column cleansing rules of the silver layer.

Each rule is a built-in Spark expression (JVM side, inside whole-stage code
generation). ``as_of`` may be a Python date or a date Column, so the same rule
serves a single run date and a replay where every load has its own run date.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

from carestar import config


def as_date(as_of) -> Column:
    if isinstance(as_of, Column):
        return as_of
    return F.lit(config.to_date(as_of))


def col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def null_if_future(c, as_of) -> Column:
    """Keep a date up to and including ``as_of``; a later date becomes NULL."""
    c = col(c)
    return F.when(c <= as_date(as_of), c)


def null_outside_range(c, lo, hi) -> Column:
    """Keep values within the inclusive bounds; others become NULL."""
    c = col(c)
    return F.when(c.between(lo, hi), c)


def floor_at_zero(c) -> Column:
    """A negative value becomes 0 of the same type; NULL stays NULL."""
    c = col(c)
    return F.when(c < 0, F.lit(0)).otherwise(c)


def repair_sign(c) -> Column:
    """A negative score becomes its magnitude."""
    return F.abs(col(c))


def fill_default(c, value: str) -> Column:
    return F.coalesce(col(c), F.lit(value))


def map_codes(c, mapping: dict[str, list[str]]) -> Column:
    """Case-insensitive, untrimmed match of whole words or initials; else NULL."""
    low = F.lower(col(c))
    out = None
    for label, tokens in mapping.items():
        cond = low.isin(*tokens)
        out = F.when(cond, F.lit(label)) if out is None else out.when(cond, F.lit(label))
    return out


def relabel(c, mapping: dict[str, str]) -> Column:
    """Exact-text fixes; other values pass through."""
    c = col(c)
    out = c
    for source, target in mapping.items():
        out = F.when(c == F.lit(source), F.lit(target)).otherwise(out)
    return out


def allow_list(c, values: list[str], default: str) -> Column:
    c = col(c)
    return F.when(c.isin(*values), c).otherwise(F.lit(default))


# Token sets of the three flag conventions.
FOLDED_TRUE = ["true", "t", "yes"]
FOLDED_FALSE = ["false", "f", "no"]
EXACT_TRUE = ["T", "true", "TRUE", "Yes"]
EXACT_FALSE = ["F", "false", "FALSE", "No"]


def normalize_flag(c, true_tokens, false_tokens, fold_case: bool, default) -> Column:
    """Text ``True``/``False`` from a token list; anything else is ``default``."""
    c = col(c)
    probe = F.lower(c) if fold_case else c
    out = F.when(probe.isin(*true_tokens), F.lit("True")).when(
        probe.isin(*false_tokens), F.lit("False")
    )
    return out if default is None else out.otherwise(F.lit(default))


def validate_phone(c, length: int = 10) -> Column:
    """Keep the text when it has ``length`` characters once hyphens are removed."""
    c = col(c)
    return F.when(F.length(F.translate(c, "-", "")) == length, c)


def split_schedule(c):
    """Split an opening schedule into (days, hours).

    ``24/7`` and ``24-7`` mean every day around the clock; any other text is
    split on single spaces into a day range and an hour range (an empty string
    when a part is missing). NULL gives NULL for both.
    """
    c = col(c)
    always = c.isin("24/7", "24-7")
    days = F.when(always, F.lit("Sun-Sat")).otherwise(F.split_part(c, F.lit(" "), F.lit(1)))
    hours = F.when(always, F.lit("12AM-11:59PM")).otherwise(
        F.split_part(c, F.lit(" "), F.lit(2))
    )
    return days, hours


def bmi_band(c) -> Column:
    """BMI band; values between bands or NULL give NULL."""
    c = col(c)

    def d(text):
        return F.lit(Decimal(text))

    return (
        F.when(c < d("18.5"), F.lit("Underweight"))
        .when(c.between(d("18.5"), d("24.9")), F.lit("Healthy"))
        .when(c.between(d("25"), d("29.9")), F.lit("Overweight"))
        .when(c >= d("30"), F.lit("Obese"))
    )


def calendar_age(c, as_of) -> Column:
    """Number of calendar-year boundaries between the birth date and ``as_of``."""
    return (F.year(as_date(as_of)) - F.year(col(c))).cast("int")


def derive_end_date(start, weeks) -> Column:
    """Start plus seven days per week; NULL when either is NULL."""
    return F.date_add(col(start), (col(weeks) * F.lit(7)).cast("int"))


def presence_label(c, present: str, absent: str) -> Column:
    return F.when(col(c).isNull(), F.lit(absent)).otherwise(F.lit(present))


# One or two hour digits 0-23, a colon, two minute digits, optional seconds.
_TIME_PATTERN = r"^([01]?[0-9]|2[0-3]):([0-5][0-9])(?::([0-5][0-9]))?\z"


def time_of_day(c) -> Column:
    """Normalize a clock time to ``HH:mm:ss``; anything else is NULL."""
    c = col(c)
    hh = F.lpad(F.regexp_extract(c, _TIME_PATTERN, 1), 2, "0")
    mm = F.regexp_extract(c, _TIME_PATTERN, 2)
    ss = F.regexp_extract(c, _TIME_PATTERN, 3)
    ss = F.when(ss == "", F.lit("00")).otherwise(ss)
    return F.when(c.rlike(_TIME_PATTERN), F.concat_ws(":", hh, mm, ss))


def batch_day(batch_id) -> Column:
    """Load day of a batch id (``YYYYMMDD * 1000 + loader``) as a date."""
    day = (col(batch_id) / F.lit(config.BATCH_DAY_DIVISOR)).cast("bigint")
    return F.to_date(day.cast("string"), "yyyyMMdd")


def batch_day_ts(batch_id) -> Column:
    """Load day of a batch id at 00:00:00 (timestamp without zone)."""
    return batch_day(batch_id).cast("timestamp_ntz")
