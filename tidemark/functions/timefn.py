"""Time expressions that do not depend on the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F

_MICROS_PER_DAY = 86_400_000_000


def unix_day(ts: Column) -> Column:
    """Days since 1970-01-01 of a timestamp, in UTC (floor division, so correct before 1970)."""
    micros = F.unix_micros(ts)
    return ((micros - F.pmod(micros, F.lit(_MICROS_PER_DAY))) / F.lit(_MICROS_PER_DAY)).cast("int")


def day_key(ts: Column) -> Column:
    """The UTC date of a timestamp as 'yyyy-MM-dd', the raw table's partition value."""
    return F.date_from_unix_date(unix_day(ts)).cast("string")


def millis_between(later: Column, earlier: Column) -> Column:
    """``later - earlier`` in whole milliseconds."""
    return F.unix_millis(later) - F.unix_millis(earlier)
