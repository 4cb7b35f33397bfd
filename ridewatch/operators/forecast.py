"""Short-horizon wait forecasts per ride, and how well they did.

Every ride's whole history is summarised by a least-squares line of wait
against time, in which a row weighs less the older it is, and blended with the
mean under the same weights.  The fit uses only weighted sums, i.e. one
partial/final aggregation, so it scales with the number of rides and never
gathers a ride's rows in one place.

The backtest needs the fit at many cut-off times.  Rows are summed per ride and
half hour first.  A cut-off's sums are then those of the cut-off before,
decayed and moved by half an hour, plus those of the half hour between, so one
pass over a ride's half hours gives all its forecasts.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ridewatch.operators.filters import ranks_for_table

HORIZON_MINUTES = 60
#: A row this much older than another one counts half as much.
HALF_LIFE_MINUTES = 30
# Weight of the trend extrapolation against the recent mean.
TREND_WEIGHT = 0.5
#: Cut-off times lie this many minutes apart; the last and the actual wait may be up to ``SEEN_MINUTES`` off.
CUTOFF_MINUTES, SEEN_MINUTES = 30, 5

SUMS = ["weight", "st", "sw", "stt", "stw"]


def fitted_rows(updates: DataFrame) -> DataFrame:
    """The rows that forecasts learn from: with an id, a readable time and a wait, exact repeats once."""
    known = F.col("entityId").isNotNull() & F.col("event_time").isNotNull() & F.col("waitTime").isNotNull()
    return updates.where(known).select("entityId", "name", "event_time", "waitTime").dropDuplicates()


def weighted_sums(t: Column, half_life_minutes: float) -> list[Column]:
    """The sums of a fit over rows ``t`` minutes after a reference time."""
    w, wait = F.pow(F.lit(2.0), t / half_life_minutes), F.col("waitTime")
    return [F.sum(x).alias(name) for name, x in zip(SUMS, [w, w * t, w * wait, w * t * t, w * t * wait], strict=True)]


def forecast_at(minutes, weight, st, sw, stt, stw, where, trend_weight: float = TREND_WEIGHT):
    """The forecast ``minutes`` after the sums' reference time, before rounding.

    Works on columns and on arrays alike; ``where(condition, a, b)`` chooses between values.
    """
    mean, middle = sw / weight, st / weight
    spread = stt / weight - middle * middle
    flat = spread < 1e-6  # all rows at one time have no slope
    slope = where(flat, 0.0 * mean, (stw / weight - middle * mean) / where(flat, 1.0 + 0.0 * mean, spread))
    return mean + trend_weight * slope * (minutes - middle)


def forecast_waits(
    updates: DataFrame,
    horizon_minutes: int = HORIZON_MINUTES,
    half_life_minutes: float = HALF_LIFE_MINUTES,
    trend_weight: float = TREND_WEIGHT,
    at: Column | None = None,
) -> DataFrame:
    """Forecast each ride's wait ``horizon_minutes`` after its newest observation, or for the time ``at``.

    Columns: entityId, name, last_event_time, last_wait, forecast_time,
    forecast_wait (INT, never negative), n_obs (rows used by the fit).
    """
    rows = fitted_rows(updates)
    latest = rows.groupBy("entityId").agg(F.max(F.struct("event_time", "waitTime", "name")).alias("_last"))
    age = (F.unix_millis("event_time") - F.unix_millis("_last.event_time")) / 60000.0
    # Landed updates pack so well that a table's size on disk says little about its rows: neither side is broadcast.
    fit = rows.join(latest.hint("merge"), "entityId").groupBy("entityId").agg(
        F.first("_last").alias("_last"), F.count(F.lit(1)).alias("n_obs"), *weighted_sums(age, half_life_minutes)
    )
    last = F.col("_last.event_time")
    time = last + F.make_interval(mins=F.lit(horizon_minutes)) if at is None else at
    minutes = (F.unix_millis(time) - F.unix_millis(last)) / 60000.0
    wait = forecast_at(minutes, *map(F.col, SUMS), lambda c, a, b: F.when(c, a).otherwise(b), trend_weight)
    return fit.select(
        "entityId",
        F.col("_last.name").alias("name"),
        last.alias("last_event_time"),
        F.col("_last.waitTime").alias("last_wait"),
        time.alias("forecast_time"),
        F.greatest(F.round(wait), F.lit(0.0)).cast("int").alias("forecast_wait"),
        "n_obs",
    )


def carried_forecasts(sums: pd.DataFrame) -> pd.DataFrame:
    """One ride's forecasts from its sums per half hour (``slot``), each relative to the half hour's end."""
    sums = sums.sort_values("slot")
    state, before, out = np.zeros(5), None, []
    for slot, *own in sums[["slot", *SUMS]].itertuples(index=False):
        if before is not None:
            n, st, sw, stt, stw = state
            gap = float(CUTOFF_MINUTES * (slot - before))
            decay = 2.0 ** (-gap / HALF_LIFE_MINUTES)
            state = decay * np.array([n, st - gap * n, sw, stt - 2 * gap * st + gap * gap * n, stw - gap * sw])
        state, before = state + np.array(own), slot
        out.append(state)
    wait = forecast_at(HORIZON_MINUTES, *np.array(out).T, np.where)
    waits = np.maximum(np.floor(wait + 0.5), 0.0)
    return pd.DataFrame({"entityId": sums["entityId"], "slot": sums["slot"], "forecast": waits})


def backtest_forecasts(updates: DataFrame) -> DataFrame:
    """Per cut-off time, every half hour: rides scored, and the mean error of repeating the last wait and of the forecast.

    A ride is scored where it has a wait just before the cut-off and one just after the forecast's
    time. The forecast learns from rows before the cut-off alone. A ride has one row per half hour when
    its forecasts are made, so a task holds a span of time, however many rows the ride has.
    """
    width = CUTOFF_MINUTES * 60_000
    slot = F.floor(F.unix_millis("event_time") / width)
    rows = fitted_rows(updates).withColumn("slot", slot)
    to_end = (F.unix_millis("event_time") - (F.col("slot") + 1) * width) / 60000.0
    sums = rows.groupBy("entityId", "slot").agg(*weighted_sums(to_end, HALF_LIFE_MINUTES))
    forecasts = sums.groupBy("entityId").applyInPandas(carried_forecasts, "entityId string, slot long, forecast double")

    scored = updates.where(ranks_for_table() & F.col("entityId").isNotNull() & F.col("event_time").isNotNull()).withColumn("slot", slot)
    into = F.unix_millis("event_time") - F.col("slot") * width
    seen = SEEN_MINUTES * 60_000
    newest = scored.where(into >= width - seen).groupBy("entityId", "slot").agg(F.max(F.struct("event_time", "waitTime")).alias("last"))
    earliest = scored.where(into < seen).groupBy("entityId", "slot").agg(F.min(F.struct("event_time", (-F.col("waitTime")).alias("negative"))).alias("next"))
    ahead = HORIZON_MINUTES // CUTOFF_MINUTES + 1
    actual = earliest.select("entityId", (F.col("slot") - ahead).alias("slot"), (-F.col("next.negative")).alias("actual"))
    both = newest.select("entityId", "slot", F.col("last.waitTime").alias("last")).join(actual, ["entityId", "slot"]).join(forecasts, ["entityId", "slot"])
    return both.groupBy("slot").agg(
        F.count(F.lit(1)).alias("n_rides"),
        F.avg(F.abs(F.col("last") - F.col("actual"))).alias("naive_mae"),
        F.avg(F.abs(F.col("forecast") - F.col("actual"))).alias("model_mae"),
    ).select(F.timestamp_millis((F.col("slot") + 1) * width).alias("cutoff"), "n_rides", "naive_mae", "model_mae")
