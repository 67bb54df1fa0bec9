"""Lap-time trimming for pace analysis.

Lap seconds are ``milliseconds / 1000`` of every lap row with a time,
repeated rows included. The exact bounds are interpolated percentiles, selected
by narrowing the range of values around them in a few passes, so no task holds
all distinct lap times. ``lap_time_trim_approx`` takes one pass with fixed-size
quantile sketches and still counts exactly against the bounds it returns.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from paddock.functions.numeric import round_percent, round_ratio
from paddock.operators.distribution import bin_index, exact_quantiles
from paddock.plans.dimensions import full_name
from paddock.session import checkpoint_root

TRIM_COLUMNS = ["total", "p_lo", "p_hi", "kept", "below", "above"]


def lap_seconds(lap_times: DataFrame) -> DataFrame:
    return (lap_times.where(F.col("milliseconds").isNotNull())
            .select((F.col("milliseconds") / F.lit(1000.0)).alias("seconds")))


def _literals(values: list[float | None]) -> tuple[Column, Column]:
    """Two bounds fetched once, so that plans which use them several times do not recompute them."""
    return F.lit(values[0]).cast("double"), F.lit(values[1]).cast("double")


def trim_bounds(lap_times: DataFrame, lo: float = 0.01, hi: float = 0.99) -> tuple[Column, Column]:
    """Exact interpolated percentiles ``lo`` and ``hi`` of lap seconds."""
    return _literals(exact_quantiles(lap_seconds(lap_times), "seconds", [lo, hi]))


def approx_trim_bounds(lap_times: DataFrame, lo: float = 0.01, hi: float = 0.99,
                       accuracy: int = 10000) -> tuple[Column, Column]:
    """Sketch-based percentiles: data values whose rank is within n / accuracy of exact."""
    found = lap_seconds(lap_times).agg(F.percentile_approx(
        "seconds", F.array(F.lit(lo), F.lit(hi)), accuracy).alias("p")).first()["p"]
    return _literals(found or [None, None])


def _trim_counts(lap_times: DataFrame, p_lo: Column, p_hi: Column) -> DataFrame:
    seconds = F.col("seconds")
    return lap_seconds(lap_times).agg(
        F.count(F.lit(1)).alias("total"),
        F.count_if((seconds >= p_lo) & (seconds <= p_hi)).alias("kept"),
        F.count_if(seconds < p_lo).alias("below"),
        F.count_if(seconds > p_hi).alias("above"),
    ).select(F.col("total").cast("bigint"), p_lo.alias("p_lo"), p_hi.alias("p_hi"),
             F.col("kept").cast("bigint"), F.col("below").cast("bigint"),
             F.col("above").cast("bigint"))


def lap_time_trim(lap_times: DataFrame, lo: float = 0.01, hi: float = 0.99) -> DataFrame:
    """Total, exact bounds, and counts kept (inclusive), below and above."""
    p_lo, p_hi = trim_bounds(lap_times, lo, hi)
    return _trim_counts(lap_times, p_lo, p_hi)


def lap_time_trim_approx(lap_times: DataFrame, lo: float = 0.01, hi: float = 0.99,
                         accuracy: int = 10000) -> DataFrame:
    """Like ``lap_time_trim`` with sketch bounds; counts are exact against them."""
    p_lo, p_hi = approx_trim_bounds(lap_times, lo, hi, accuracy)
    return _trim_counts(lap_times, p_lo, p_hi)


def trimmed_laps(lap_times: DataFrame, lo: float = 0.01, hi: float = 0.99) -> DataFrame:
    """Lap rows whose seconds lie within the exact [p_lo, p_hi], columns unchanged."""
    p_lo, p_hi = trim_bounds(lap_times, lo, hi)
    seconds = F.col("milliseconds") / F.lit(1000.0)
    return lap_times.where(F.col("milliseconds").isNotNull()
                           & (seconds >= p_lo) & (seconds <= p_hi))


def _stage_range(lo: Column, hi: Column, bins: int) -> tuple[Column, Column]:
    """Lower edge and bin width; a constant stage is widened to [v - 0.5, v + 0.5]."""
    start = F.when(lo == hi, lo - F.lit(0.5)).otherwise(lo)
    end = F.when(lo == hi, hi + F.lit(0.5)).otherwise(hi)
    return start, (end - start) / F.lit(float(bins))


def lap_time_histogram(lap_times: DataFrame, bins: int = 100, lo: float = 0.01,
                       hi: float = 0.99) -> DataFrame:
    """Histograms of lap seconds before ('all') and after ('trimmed') trimming.

    The laps are read once, to count them per whole millisecond; bounds, ranges and both
    histograms follow from that small table, which is kept on shared storage.
    """
    checkpoint_root(lap_times.sparkSession)
    values = lap_seconds(lap_times).groupBy("seconds").agg(F.count(F.lit(1)).alias("n")).checkpoint()
    seconds = F.col("seconds")
    p_lo, p_hi = _literals(exact_quantiles(values, "seconds", [lo, hi], "n"))
    inside = (seconds >= p_lo) & (seconds <= p_hi)
    ranges = values.agg(F.min(seconds).alias("a_lo"), F.max(seconds).alias("a_hi"),
                        F.min(F.when(inside, seconds)).alias("t_lo"),
                        F.max(F.when(inside, seconds)).alias("t_hi"))
    a_start, a_width = _stage_range(ranges.select("a_lo").scalar(),
                                    ranges.select("a_hi").scalar(), bins)
    t_start, t_width = _stage_range(ranges.select("t_lo").scalar(),
                                    ranges.select("t_hi").scalar(), bins)
    whole = lambda value: F.round(value * F.lit(1000.0))  # bins are found in whole milliseconds
    in_bin = lambda start, width: bin_index(whole(seconds), whole(start), whole(start + width * F.lit(float(bins))), bins)
    pairs = (values.select(in_bin(a_start, a_width).alias("a_bin"),
                           F.when(inside, in_bin(t_start, t_width)).alias("t_bin"), "n")
             .groupBy("a_bin", "t_bin").agg(F.sum("n").alias("n")))
    counts = (pairs.groupBy(F.lit("all").alias("stage"), F.col("a_bin").alias("bin"))
              .agg(F.sum("n").alias("count"))
              .unionByName(pairs.where(F.col("t_bin").isNotNull())
                           .groupBy(F.lit("trimmed").alias("stage"), F.col("t_bin").alias("bin"))
                           .agg(F.sum("n").alias("count"))))
    frame = lap_times.sparkSession.range(2 * bins).select(
        F.when(F.col("id") < bins, F.lit("all")).otherwise(F.lit("trimmed")).alias("stage"),
        (F.col("id") % bins).cast("int").alias("bin"))
    start = F.when(F.col("stage") == "all", a_start).otherwise(t_start)
    width = F.when(F.col("stage") == "all", a_width).otherwise(t_width)
    return (frame.join(F.broadcast(counts), ["stage", "bin"], "left")
            .select("stage", "bin", (start + F.col("bin") * width).alias("lower"),
                    (start + (F.col("bin") + 1) * width).alias("upper"),
                    F.coalesce(F.col("count"), F.lit(0)).cast("bigint").alias("count"))
            .where(start.isNotNull())
            .orderBy("stage", "bin"))


def lap_time_consistency(lap_times: DataFrame, wh, lo: float = 0.01,
                         hi: float = 0.99) -> DataFrame:
    """Per (race, driver): laps with a time, laps inside the trimmed range, their exact
    mean (half away from zero, 3 places) and range in seconds, and the entry's finish and
    gain from the fact (NULL when the fact has no such entry).

    A lap delivered several times counts once. Laps are aggregated per (race, driver)
    before any join, so a driver holding many laps only adds rows to partial counts.
    """
    lap_times = lap_times.groupBy("raceId", "driverId", "lap").agg(F.min("milliseconds").alias("milliseconds"))
    p_lo, p_hi = trim_bounds(lap_times, lo, hi)
    seconds = F.col("milliseconds") / F.lit(1000.0)
    inside = F.col("milliseconds").isNotNull() & (seconds >= p_lo) & (seconds <= p_hi)
    per_entry = (lap_times.groupBy("raceId", "driverId")
                 .agg(F.count("milliseconds").alias("timed_laps"),
                      F.count_if(inside).alias("trimmed_laps"),
                      F.sum(F.when(inside, F.col("milliseconds"))).alias("_sum_ms"),
                      F.min(F.when(inside, F.col("milliseconds"))).alias("_min_ms"),
                      F.max(F.when(inside, F.col("milliseconds"))).alias("_max_ms")))
    keys = (wh.dim_driver.select(F.col("driver_id").alias("driverId"), "driver_sk"),
            wh.dim_race.select(F.col("race_id").alias("raceId"), "race_sk"))
    fact = wh.fact_result.select("driver_sk", "race_sk", "finish", "gain")
    entries = (per_entry.join(keys[0], "driverId", "left").join(keys[1], "raceId", "left")
               .join(fact, ["driver_sk", "race_sk"], "left"))
    mean_ms = round_ratio(F.col("_sum_ms"), F.col("trimmed_laps"), 0, 18)
    return entries.select(
        "raceId", "driverId", F.col("timed_laps").cast("bigint"),
        F.col("trimmed_laps").cast("bigint"),
        (mean_ms / F.lit(1000)).cast("decimal(12,3)").alias("mean_seconds"),
        ((F.col("_max_ms") - F.col("_min_ms")).cast("decimal(18,0)") / F.lit(1000))
        .cast("decimal(12,3)").alias("range_seconds"),
        "finish", "gain")


def laps_led_by_season(lap_times: DataFrame, races: DataFrame, drivers: DataFrame) -> DataFrame:
    """Per (season, driver): laps in first place, races led, share of the season's led laps
    and the most laps led in a row within one race. A lap delivered several times counts once.

    Consecutive laps share the difference between their number and their rank among the
    driver's led laps of the race, so the longest run is the largest such group.
    """
    led = lap_times.where(F.col("position") == 1).select("raceId", "driverId", "lap").distinct()
    rank = F.row_number().over(Window.partitionBy("raceId", "driverId").orderBy("lap"))
    per_race = (led.withColumn("run", F.col("lap") - rank)
                .groupBy("raceId", "driverId", "run").agg(F.count(F.lit(1)).alias("n"))
                .groupBy("raceId", "driverId").agg(F.sum("n").alias("laps"), F.max("n").alias("longest")))
    seasons = races.groupBy("raceId").agg(F.min("year").cast("smallint").alias("season"))
    names = drivers.groupBy("driverId").agg(F.min(full_name(F.col("forename"), F.col("surname"))).alias("driver"))
    rows = (per_race.join(seasons, "raceId").groupBy("season", "driverId")
            .agg(F.sum("laps").alias("laps_led"), F.count(F.lit(1)).alias("races_led"),
                 F.max("longest").alias("longest_run")))
    total = F.sum("laps_led").over(Window.partitionBy("season"))
    return (rows.withColumn("pct_led", round_percent(F.col("laps_led"), total)).join(names, "driverId", "left")
            .select("season", F.col("driverId").alias("driver_id"), "driver", "laps_led", "races_led",
                    "pct_led", "longest_run"))
