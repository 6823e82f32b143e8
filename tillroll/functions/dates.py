"""Timezone-naive date helpers. Column arguments are column names or SQL expressions."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillroll.functions.text import quote_text

_ISO_DATE = r"\A(?!0000)\d{4}-\d\d-\d\d(?:[ T]\d\d:\d\d:\d\d)?\z"


def timestamp_sql(text: str, pattern: str | None = None) -> str:
    """Return SQL that parses ``text`` as ``timestamp_ntz``, yielding null if it is invalid.

    Without a Spark datetime ``pattern``, only ``yyyy-MM-dd`` with an optional ``HH:mm:ss`` is
    accepted. With a pattern, the text is parsed as UTC so that DST transitions in the session time
    zone cannot shift it.
    """
    if pattern is None:
        return (
            f"if({text} rlike r'{_ISO_DATE}', try_cast({text} as timestamp_ntz), null)"
        )
    utc_timestamp = f"try_to_timestamp({text} || ' Z', {quote_text(pattern + ' X')})"
    return from_epoch_micros_sql(f"unix_micros({utc_timestamp})")


def from_epoch_micros_sql(micros: str) -> str:
    """Return SQL that converts microseconds since the Unix epoch to ``timestamp_ntz``."""
    return f"timestampadd(microsecond, {micros}, timestamp_ntz '1970-01-01 00:00:00')"


def to_day(timestamp: str) -> Column:
    """Cast a ``timestamp_ntz`` value to a date."""
    return F.expr(f"cast({timestamp} as date)")


def format_iso_date(timestamp: str) -> Column:
    """Format a timestamp as ``yyyy-MM-dd``."""
    return F.expr(f"cast(cast({timestamp} as date) as string)")


def format_month(timestamp: str) -> Column:
    """Format a timestamp's month as ``01`` to ``12``."""
    return F.expr(f"lpad(month({timestamp}), 2, '0')")


def format_year_month(timestamp: str) -> Column:
    """Format a timestamp as ``yyyy-MM``."""
    return F.expr(
        f"lpad(year({timestamp}), 4, '0') || '-' || lpad(month({timestamp}), 2, '0')"
    )


def to_month_index(year_month: str) -> Column:
    """Convert ``yyyy-MM`` to an integer index in which consecutive months differ by one."""
    return F.expr(f"int(left({year_month}, 4)) * 12 + int(right({year_month}, 2))")
