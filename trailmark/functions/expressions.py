"""Column expressions used by the models and reports.

All of them are built-in Spark expressions, so they run inside whole-stage
code generation. Calendar helpers work on epoch values, which makes every
UTC date, hour and week independent of the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from trailmark.schemas import ANONYMOUS, HIGH_ENGAGEMENT_SECONDS

# ISO-8601 date-time: 'T' or a space between date and time, an optional
# fraction, and an optional offset written as Z or +hh:mm / -hh:mm.
ISO_INSTANT_PATTERN = (
    r"^[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}:[0-9]{2}"
    r"(\.[0-9]+)?(Z|[+-][0-9]{2}:[0-9]{2})?$"
)
_OFFSET_PATTERN = r"(Z|[+-][0-9]{2}:[0-9]{2})$"

_MICROS_PER_DAY = 86_400_000_000
_SECONDS_PER_HOUR = 3600


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def try_parse_instant(text: Column | str) -> Column:
    """Parse ISO-8601 text to an instant; NULL when it is not one.

    Text without an offset is read as UTC whatever the session time zone,
    and only the ISO shapes above are accepted (Spark alone would also take
    forms such as '2024').
    """
    text = _col(text)
    with_zone = F.when(text.rlike(_OFFSET_PATTERN), text).otherwise(F.concat(text, F.lit("Z")))
    return F.when(text.rlike(ISO_INSTANT_PATTERN), with_zone.try_cast("timestamp"))


def is_unparseable_instant(text: Column | str) -> Column:
    """True when the text is present but is not a valid ISO-8601 instant."""
    text = _col(text)
    return text.isNotNull() & try_parse_instant(text).isNull()


def parse_instant(text: Column | str) -> Column:
    """Parse ISO-8601 text to an instant and fail the job on text that is not one."""
    text = _col(text)
    refused = F.raise_error(F.concat(F.lit("unparseable event timestamp: "), text))
    return F.coalesce(try_parse_instant(text), F.when(text.isNotNull(), refused).cast("timestamp"))


def utc_date(ts: Column | str) -> Column:
    """The UTC calendar date of an instant."""
    micros = F.unix_micros(_col(ts))
    day = F.lit(_MICROS_PER_DAY)
    return F.date_from_unix_date(F.call_function("div", micros - F.pmod(micros, day), day).cast("int"))


def utc_hour(ts: Column | str) -> Column:
    """An instant truncated to the start of its UTC hour."""
    seconds = F.unix_seconds(_col(ts))
    return F.timestamp_seconds(F.floor(seconds / F.lit(_SECONDS_PER_HOUR)) * F.lit(_SECONDS_PER_HOUR))


def week_start(date: Column | str) -> Column:
    """The Monday on or before a date (1970-01-01 was a Thursday)."""
    date = _col(date)
    return F.date_sub(date, F.pmod(F.unix_date(date) + F.lit(3), F.lit(7)))


def date_text(date: Column | str) -> Column:
    """A date as YYYY-MM-DD text."""
    return F.date_format(_col(date), "yyyy-MM-dd")


def surrogate_key(c: Column | str) -> Column:
    """32 lower-case hex digits of the MD5 of the UTF-8 text; NULL stays NULL."""
    return F.md5(_col(c))


def path_category(path: Column | str) -> Column:
    """Second '/'-separated field of a path, lower-cased: '/product/101' gives 'product'.

    '/', 'home' and full URLs give the empty string and a query string stays
    attached, exactly as a split on '/' does.
    """
    return F.lower(F.split_part(_col(path), F.lit("/"), F.lit(2)))


def path_segment(path: Column | str, n: int) -> Column:
    """The n-th '/'-separated field of a path (from 1); empty when absent."""
    return F.split_part(_col(path), F.lit("/"), F.lit(n))


def high_engagement(duration: Column | str, threshold: float = HIGH_ENGAGEMENT_SECONDS) -> Column:
    """True when the dwell time is strictly above the threshold; NULL gives false, NaN true."""
    return F.coalesce(_col(duration) > F.lit(threshold), F.lit(False))


def fill_anonymous(user_id: Column | str, token: str = ANONYMOUS, null_tokens: tuple[str, ...] = ()) -> Column:
    """Replace a missing user id with the anonymous token.

    Values listed in null_tokens (none by default) are treated as missing too.
    """
    user_id = _col(user_id)
    if null_tokens:
        user_id = F.when(~user_id.isin(*null_tokens), user_id)
    return F.coalesce(user_id, F.lit(token))


def percent(part: Column | str, whole: Column | str) -> Column:
    """part / whole as a percentage rounded to two places, halves away from zero.

    The ratio is taken in double and scaled by 100; rounding scales by 100
    again, rounds to a whole number and divides back, which is exact where
    rounding the double to two places directly is not (23 of 4000 gives 0.57).
    A zero divisor gives NULL.
    """
    ratio = _col(part).cast("double") / F.nullif(_col(whole), F.lit(0)) * F.lit(100)
    return F.round(ratio * F.lit(100), 0) / F.lit(100)
