"""Calendar helpers over the integer date key (YYYYMMDD) and real dates."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.numeric import col_of


def key_to_date(c="date_id") -> Column:
    """YYYYMMDD integer to a date, by arithmetic rather than text parsing."""
    k = col_of(c)
    return F.make_date(F.floor(k / 10000).cast("int"), (F.floor(k / 100) % 100).cast("int"),
                       (k % 100).cast("int"))


def key_month(c="date_id") -> Column:
    """'YYYY-MM' text of a date key."""
    k = col_of(c)
    return F.format_string("%04d-%02d", F.floor(k / 10000).cast("int"), (F.floor(k / 100) % 100).cast("int"))


def reading_time(date_key="date_id", time_key="time_id") -> Column:
    """Timestamp (no zone) from the date key and an HHMM time key."""
    t = col_of(time_key)
    return F.make_timestamp_ntz(
        F.floor(col_of(date_key) / 10000).cast("int"), (F.floor(col_of(date_key) / 100) % 100).cast("int"),
        (col_of(date_key) % 100).cast("int"), F.floor(t / 100).cast("int"), (t % 100).cast("int"), F.lit(0))


def clock_micros(c) -> Column:
    """Microseconds from 1970 to a timestamp without zone, whatever the session's zone."""
    t = col_of(c)
    seconds = F.unix_date(F.to_date(t)).cast("bigint") * 86400 + F.hour(t) * 3600 + F.minute(t) * 60
    return seconds * 1_000_000 + (F.extract(F.lit("SECOND"), t) * 1_000_000).cast("bigint")


def weekday_sunday0(c) -> Column:
    """Weekday number with Sunday as 0 (Spark counts Sunday as 1)."""
    return (F.dayofweek(col_of(c)) - 1).cast("int")


def is_weekend(c) -> Column:
    return F.dayofweek(col_of(c)).isin(1, 7)


def whole_years(start, as_of) -> Column:
    """Completed years from ``start`` to ``as_of``; 29 February is reached on 1 March."""
    s, a = col_of(start), col_of(as_of)
    years = F.year(a) - F.year(s)
    not_yet = (F.month(a) < F.month(s)) | ((F.month(a) == F.month(s)) & (F.dayofmonth(a) < F.dayofmonth(s)))
    return (years - F.when(not_yet, 1).otherwise(0)).cast("int")


def calendar(spark: SparkSession, start: dt.date, end: dt.date, name: str = "day") -> DataFrame:
    """One row per calendar day of an inclusive period, generated by Spark.

    The period is a bounded literal range, so the spine is small and the
    sequence is expanded on the executors.
    """
    return (spark.range(1)
            .select(F.explode(F.sequence(F.lit(start), F.lit(end), F.expr("INTERVAL 1 DAY"))).alias(name)))
