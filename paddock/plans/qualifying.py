"""Qualifying pace: each driver's best qualifying lap against the pole lap.

Session times arrive as text (``m:ss.sss``, sometimes without minutes, or a
null token / empty string when the session was not reached). They are
parsed to exact ``decimal(10,3)`` seconds, so gaps carry no floating-point
noise. The pole time is a per-race minimum (an aggregation per race, joined
back), not a window over the whole table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paddock.functions.parsing import clean_text

# Lap time text: optional whole minutes and a colon, then seconds with decimals.
LAP_TEXT = r"^(?:([0-9]+):)?([0-9]+(?:\.[0-9]+)?)$"


def lap_seconds_text(text: Column) -> Column:
    """``'1:49.094'`` -> 109.094 as decimal(10,3); NULL for tokens and malformed text."""
    cleaned = clean_text(text)
    minutes = F.regexp_extract(cleaned, LAP_TEXT, 1)
    seconds = F.regexp_extract(cleaned, LAP_TEXT, 2)
    total = (F.when(minutes == "", F.lit(0)).otherwise(minutes.try_cast("int")) * 60
             + seconds.try_cast("decimal(10,3)"))
    return F.when(cleaned.rlike(LAP_TEXT), total.cast("decimal(10,3)"))


def qualifying_pace(qualifying: DataFrame) -> DataFrame:
    """Per (race, driver): best session lap, the race's pole lap, and the gap to it.

    Drivers without any timed session lap are left out.
    """
    best = (qualifying.select(
        "raceId", "driverId", "position",
        F.least(lap_seconds_text(F.col("q1")), lap_seconds_text(F.col("q2")),
                lap_seconds_text(F.col("q3"))).alias("lap"))
        .where(F.col("lap").isNotNull())
        .groupBy("raceId", "driverId")
        .agg(F.min("lap").alias("best_seconds"), F.min("position").alias("position")))
    pole = best.groupBy("raceId").agg(F.min("best_seconds").alias("pole_seconds"))
    return (best.join(pole, "raceId")
            .select("raceId", "driverId", "position", "best_seconds", "pole_seconds",
                    (F.col("best_seconds") - F.col("pole_seconds")).cast("decimal(10,3)")
                    .alias("gap_seconds")))
