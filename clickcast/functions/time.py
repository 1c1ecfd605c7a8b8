"""Local time parts of epoch-second timestamps.

Local time is the epoch second plus a fixed offset, so every part is plain
integer arithmetic that stays inside whole-stage codegen and does not depend
on the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from clickcast.config import DEFAULT_CONFIG, ClickLogConfig

SECONDS_PER_DAY = 86400


def local_seconds(ts: Column, cfg: ClickLogConfig = DEFAULT_CONFIG) -> Column:
    return ts + F.lit(cfg.utc_offset_seconds)


def local_day_number(ts: Column, cfg: ClickLogConfig = DEFAULT_CONFIG) -> Column:
    """Days since 1970-01-01 of the local date; orders days across month ends."""
    return F.floor(local_seconds(ts, cfg) / SECONDS_PER_DAY).cast("int")


def local_date(ts: Column, cfg: ClickLogConfig = DEFAULT_CONFIG) -> Column:
    return F.date_from_unix_date(local_day_number(ts, cfg))


def local_hour(ts: Column, cfg: ClickLogConfig = DEFAULT_CONFIG) -> Column:
    return F.pmod(F.floor(local_seconds(ts, cfg) / 3600), F.lit(24)).cast("int")


def local_weekday(ts: Column, cfg: ClickLogConfig = DEFAULT_CONFIG) -> Column:
    """Monday = 0 ... Sunday = 6 (1970-01-01 was a Thursday)."""
    return F.pmod(local_day_number(ts, cfg) + F.lit(3), F.lit(7)).cast("int")


def local_day_of_month(ts: Column, cfg: ClickLogConfig = DEFAULT_CONFIG) -> Column:
    return F.dayofmonth(local_date(ts, cfg)).cast("int")


def local_show_time(ts: Column, cfg: ClickLogConfig = DEFAULT_CONFIG) -> Column:
    """Local wall-clock time as TIMESTAMP_NTZ."""
    return F.timestamp_add("SECOND", local_seconds(ts, cfg), F.expr("TIMESTAMP_NTZ'1970-01-01 00:00:00'"))


def with_time_parts(df, ts_col: str = "context_timestamp", cfg: ClickLogConfig = DEFAULT_CONFIG,
                    show_time: bool = True):
    """Add show_time, weekday, hour, day (day of month) and day_number.

    ``day_number`` (days since the epoch of the local date) is the column to
    partition and order by; ``day`` is the day of month for display and for
    day-set filters.
    """
    ts = F.col(ts_col)
    cols = {
        "weekday": local_weekday(ts, cfg),
        "hour": local_hour(ts, cfg),
        "day": local_day_of_month(ts, cfg),
        "day_number": local_day_number(ts, cfg),
    }
    if show_time:
        cols = {"show_time": local_show_time(ts, cfg), **cols}
    return df.withColumns(cols)


def calendar_flags(df, cfg: ClickLogConfig = DEFAULT_CONFIG, weekend_days=(5, 6)):
    """Add is_eleven (click on the target day) and is_weekend.

    ``weekend_days`` defaults to Saturday and Sunday. The calendar flag job
    passes (0, 6): its weekend flag marks Monday and Sunday.
    """
    return df.withColumns({
        "is_eleven": (F.col("day") == cfg.target_day).cast("int"),
        "is_weekend": F.col("weekday").isin(*weekend_days).cast("int"),
    })
