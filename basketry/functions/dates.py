"""Date and time column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Shape of a shop timestamp: whole seconds, optionally followed by a fraction.
SHOP_TIMESTAMP_PATTERN = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}(\.\d{1,9})?$"
SHOP_TIMESTAMP_FORMAT = "yyyy-MM-dd HH:mm:ss"


def parse_timestamp(text: Column, fmt: str = SHOP_TIMESTAMP_FORMAT) -> Column:
    """Zone-less timestamp cut (not rounded) to the whole second.

    Text that is not a shop timestamp raises, whatever the session's ANSI
    setting, so a bad date fails the load instead of turning into null.
    """
    whole_seconds = F.substring(text, 1, 19)
    if fmt == SHOP_TIMESTAMP_FORMAT:
        # the ISO shape is checked by the pattern, so the fast built-in cast
        # can parse it (about twice as fast as a formatter-based parse)
        parsed = whole_seconds.cast("timestamp_ntz")
    else:
        parsed = F.to_timestamp_ntz(whole_seconds, F.lit(fmt))
    bad = text.isNotNull() & (~text.rlike(SHOP_TIMESTAMP_PATTERN) | parsed.isNull())
    return F.when(bad, F.raise_error(F.concat(F.lit("unparseable InvoiceDate: "), text))).otherwise(
        parsed
    )


def month_start(ts: Column) -> Column:
    """First day of the calendar month, as a DATE."""
    return F.trunc(F.to_date(ts), "month")


def month_label(ts: Column) -> Column:
    """Calendar month as 'yyyy-MM'."""
    return F.date_format(ts, "yyyy-MM")


def elapsed_days(start: Column, end: Column) -> Column:
    """Completed 24-hour periods from start to end (23:00 to 01:00 is 0)."""
    return F.timestamp_diff("DAY", start, end)


def period_index(cohort_month: Column, month: Column) -> Column:
    """Whole calendar months between two first-of-month dates."""
    return F.months_between(month, cohort_month).cast("int")
