"""Statistics of whole parks, which list their rides in a directory."""

from __future__ import annotations

import zoneinfo

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ridewatch.operators.aggregates import truncated_mean
from ridewatch.operators.filters import is_operating

# Time zones differ by whole quarters of an hour, so waits may be summed per quarter before their local hour is known.
QUARTER_MS = 900_000


def known_zone(name: Column) -> Column:
    """A time zone's name if it is one of the IANA database that Spark knows too, else UTC."""
    readable = F.concat(F.lit("2000-01-01 00:00:00 "), name).try_cast("timestamp").isNotNull()
    return F.when(name.isin(sorted(zoneinfo.available_timezones())) & readable, name).otherwise(F.lit("UTC"))


def busy_hours(updates: DataFrame, parks: DataFrame) -> DataFrame:
    """Per park and hour of its local day: observations of operating rides, distinct rides, and their mean and greatest wait.

    ``parks`` lists rides (entityId) with feed_id and timezone. A ride listed by several parks counts for each; rides listed
    nowhere count under a NULL park. Waits are summed per ride and quarter of an hour before the join, so it never moves single rows.
    """
    rows = updates.where(is_operating() & F.col("waitTime").isNotNull() & F.col("event_time").isNotNull())
    quarter = F.floor(F.unix_millis("event_time") / QUARTER_MS).alias("_q")
    sums = rows.groupBy("entityId", quarter).agg(F.count("waitTime").alias("_n"), F.sum("waitTime").alias("_sum"), F.max("waitTime").alias("_max"))
    listed = parks.where("entityId is not null").select("entityId", "feed_id", "timezone").distinct().withColumn("_zone", known_zone(F.col("timezone")))
    local = F.from_utc_timestamp(F.timestamp_millis(F.col("_q") * QUARTER_MS), F.coalesce("_zone", F.lit("UTC")))
    keys = ["feed_id", "timezone", "local_hour"]
    per_ride = sums.join(listed, "entityId", "left").withColumn("local_hour", F.hour(local)).groupBy(*keys, "entityId").agg(
        F.sum("_n").alias("_n"), F.sum("_sum").alias("_sum"), F.max("_max").alias("_max")
    )
    return per_ride.groupBy(*keys).agg(
        F.sum("_n").alias("n_obs"),
        F.count("entityId").alias("n_rides"),
        (F.sum("_sum") / F.sum("_n")).cast("long").cast("int").alias("avg_wait"),
        F.max("_max").alias("max_wait"),
    )


def park_overview(states: DataFrame, members: DataFrame) -> DataFrame:
    """Per park: rides, how many operate or are down, the waits of operating ones and the newest time.

    ``states`` has one row per ride; ``members`` lists each park's rides once. Rides listed nowhere count under a NULL park.
    """
    operating = F.when(is_operating(), F.col("waitTime"))
    return states.join(members, "entityId", "left").withColumn("_wait", operating).groupBy("feed_id").agg(
        F.count(F.lit(1)).alias("n_rides"),
        F.count_if(is_operating()).alias("n_operating"),
        F.count_if(F.col("status") == "DOWN").alias("n_down"),
        truncated_mean("_wait").alias("avg_wait"),
        F.max("_wait").alias("max_wait"),
        F.max("event_time").alias("newest_time"),
    )
