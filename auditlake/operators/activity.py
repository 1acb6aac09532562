"""Activity of the last days, answered from a stored summary of each day.

A summary holds a day's number of events and sketches of its hosts and users.
Sketches can be merged, so any period is estimated without reading its events
again, and late events only add another summary to their day.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from auditlake.functions.events import event_time, with_defaults
from auditlake.session import path_exists

SUMMARY = "day date, events long, hosts binary, users binary, batch string"


def daily_summaries(events: DataFrame) -> DataFrame:
    """One summary per UTC day; events without a readable time are left out."""
    events = with_defaults(events).withColumn("day", event_time("timestamp").cast("date")).where("day IS NOT NULL")
    return events.groupBy("day").agg(
        F.count("*").alias("events"),
        # Sketches leave out empty texts, but an empty host name counts.
        F.hll_sketch_agg(F.concat(F.lit("="), "hostname")).alias("hosts"),
        F.hll_sketch_agg(F.nullif("user", F.lit(""))).alias("users"),
    )


def add_to_summaries(events: DataFrame, batch: str, table: str) -> None:
    """Summarise a batch of new events into ``table``, on whatever days they fall.

    The days that an earlier, broken-off run of the same ``batch`` has stored
    are not added again.
    """
    spark, new = events.sparkSession, daily_summaries(events).withColumn("batch", F.lit(batch))
    if path_exists(spark, table):
        held = read_summaries(spark, table).where(F.col("batch") == batch).select("day")
        new = new.join(held, "day", "left_anti")
    new.write.mode("append").parquet(table)


def read_summaries(spark: SparkSession, table: str) -> DataFrame:
    """All summaries, several for a day that more than one batch had events of."""
    return spark.read.schema(SUMMARY).parquet(table)


def rolling_activity(summaries: DataFrame, days: int = 7) -> DataFrame:
    """For every day with events, the activity of the ``days`` calendar days that end with it.

    ``events`` is exact, ``hosts`` and ``users`` are estimates of how many
    different ones there were (within about 2 %).
    """
    merged = lambda column: F.hll_union_agg(column).alias(column)
    daily = summaries.groupBy("day").agg(F.sum("events").alias("events"), merged("hosts"), merged("users"))
    # A day counts for itself and the days after it.
    ahead = daily.withColumn("ahead", F.explode(F.sequence(F.lit(0), F.lit(days - 1))))
    windows = ahead.groupBy(F.date_add("day", F.col("ahead")).alias("day")).agg(
        F.min("ahead").alias("nearest"), F.sum("events").alias("events"), merged("hosts"), merged("users")
    )
    estimate = lambda column: F.hll_sketch_estimate(column).cast("double").alias(column)
    return windows.where("nearest = 0").select("day", "events", estimate("hosts"), estimate("users"))
