"""Profiling of the raw sources, before any deduplication.

Each profile is one aggregation plan over a typed source (null tokens and
unparsable text already NULL). Per-table figures use one pass with a
conditional count per column; distributions use the histogram and
exact-percentile operators, which aggregate map-side.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paddock.functions.labels import era_label
from paddock.operators.distribution import exact_percentiles, histogram


def table_coverage(sources: dict[str, DataFrame | None]) -> DataFrame:
    """Per non-empty source: rows, columns, columns holding a NULL, and % NULL cells."""
    parts = []
    for name, df in sources.items():
        if df is None:
            continue
        cols = df.columns
        counts = df.agg(F.count(F.lit(1)).alias("_rows"),
                        *[F.count_if(F.col(f"`{c}`").isNull()).alias(f"_n{i}")
                          for i, c in enumerate(cols)])
        nulls = [F.col(f"_n{i}") for i in range(len(cols))]
        with_nulls = reduce(lambda a, b: a + b,
                            [F.when(n > 0, 1).otherwise(0) for n in nulls], F.lit(0))
        null_cells = reduce(lambda a, b: a + b, nulls, F.lit(0))
        parts.append(counts.where(F.col("_rows") > 0).select(
            F.lit(name).alias("source"), F.col("_rows").cast("bigint").alias("rows"),
            F.lit(len(cols)).alias("columns"), with_nulls.cast("int").alias("columns_with_nulls"),
            (F.lit(100.0) * null_cells / (F.col("_rows") * F.lit(len(cols))))
            .alias("pct_null_cells")))
    return reduce(DataFrame.unionByName, parts)


def null_profile(df: DataFrame, threshold: float = 10.0) -> DataFrame:
    """% NULL of each column that has NULLs; flagged above ``threshold`` percent."""
    cols = df.columns
    counts = df.agg(F.count(F.lit(1)).alias("_rows"),
                    *[F.count_if(F.col(f"`{c}`").isNull()).alias(c) for c in cols])
    long = counts.unpivot(["_rows"], cols, "column_name", "_nulls")
    return (long.where(F.col("_nulls") > 0)
            .select("column_name",
                    (F.lit(100.0) * F.col("_nulls") / F.col("_rows")).alias("pct_null"))
            .withColumn("flagged", F.col("pct_null") > F.lit(float(threshold)))
            .orderBy(F.col("pct_null").desc(), "column_name"))


def sentinel_profile(results: DataFrame) -> DataFrame:
    """Rows starting from the pit lane (grid 0) and rows without a final order."""
    agg = results.agg(F.count(F.lit(1)).alias("rows"),
                      F.count_if(F.col("grid") == 0).alias("grid_zero"),
                      F.count_if(F.col("positionOrder").isNull()).alias("no_finish"))
    return agg.select(
        F.col("rows").cast("bigint"), F.col("grid_zero").cast("bigint"),
        (F.lit(100.0) * F.col("grid_zero") / F.col("rows")).alias("pct_grid_zero"),
        F.col("no_finish").cast("bigint"),
        (F.lit(100.0) * F.col("no_finish") / F.col("rows")).alias("pct_no_finish"))


def pit_coverage_by_year(pit_stops: DataFrame, races: DataFrame) -> DataFrame:
    """Pit-stop rows per season of their race (rows of unknown races left out)."""
    years = races.select("raceId", "year").where(F.col("year").isNotNull())
    return (pit_stops.select("raceId").join(years, "raceId")
            .groupBy("year").agg(F.count(F.lit(1)).alias("stop_rows"))
            .orderBy("year"))


def years_before_coverage(pit_stops: DataFrame, races: DataFrame) -> DataFrame:
    """First season with pit-stop rows, and the number of earlier seasons with races."""
    covered = races.join(pit_stops.select("raceId").distinct(), "raceId", "left_semi")
    first = covered.agg(F.min("year")).scalar()
    earlier = races.where(F.col("year") < first).select("year").distinct() \
        .agg(F.count(F.lit(1))).scalar()
    return races.sparkSession.range(1).select(
        first.cast("int").alias("first_year"),
        F.coalesce(earlier, F.lit(0)).cast("bigint").alias("years_before"))


def grid_histogram(results: DataFrame, bins: int = 30) -> DataFrame:
    """Equal-width histogram of starting slots greater than zero."""
    return histogram(results.where(F.col("grid") > 0), "grid", bins).orderBy("bin")


def grid_box_stats(results: DataFrame) -> DataFrame:
    """Quartiles, whiskers (1.5 IQR), outliers, maximum and grids above 26."""
    values = results.where(F.col("grid") > 0).select(F.col("grid").alias("v"))
    q = exact_percentiles(values, "v", [0.25, 0.5, 0.75])
    q1 = q.select(F.col("p")[0]).scalar()
    med = q.select(F.col("p")[1]).scalar()
    q3 = q.select(F.col("p")[2]).scalar()
    iqr = q3 - q1
    low_fence = q1 - F.lit(1.5) * iqr
    high_fence = q3 + F.lit(1.5) * iqr
    whiskers = values.agg(F.min(F.when(F.col("v") >= low_fence, F.col("v"))).alias("wl"),
                          F.max(F.when(F.col("v") <= high_fence, F.col("v"))).alias("wh"))
    wl = whiskers.select("wl").scalar()
    wh = whiskers.select("wh").scalar()
    tallies = values.agg(
        F.count_if((F.col("v") < wl) | (F.col("v") > wh)).alias("outliers"),
        F.max("v").alias("max_grid"), F.count_if(F.col("v") > 26).alias("above_26"))
    return tallies.select(
        q1.alias("q1"), med.alias("median"), q3.alias("q3"), iqr.alias("iqr"),
        wl.cast("int").alias("whisker_low"), wh.cast("int").alias("whisker_high"),
        F.col("outliers").cast("bigint"), F.col("max_grid").cast("int"),
        F.col("above_26").cast("bigint"))


def gain_distribution(results: DataFrame, bins: int = 50) -> DataFrame:
    """Places gained (grid - final order) for a real grid slot and a known order:
    extremes, median and equal-width bin counts."""
    values = (results.where((F.col("grid") > 0) & F.col("positionOrder").isNotNull())
              .select((F.col("grid") - F.col("positionOrder")).alias("gain")))
    med = exact_percentiles(values, "gain", [0.5]).select(F.col("p")[0]).scalar()
    hist = histogram(values, "gain", bins)
    counts = hist.agg(F.sort_array(F.collect_list(F.struct("bin", "count"))).alias("_b")) \
        .select(F.transform("_b", lambda x: x["count"]).alias("bin_counts"))
    extremes = values.agg(F.min("gain").alias("min_gain"), F.max("gain").alias("max_gain"))
    return extremes.select(
        F.col("min_gain").cast("int"), F.col("max_gain").cast("int"),
        med.alias("median_gain"),
        counts.select("bin_counts").scalar().cast("array<bigint>").alias("bin_counts"))


def races_per_year(races: DataFrame) -> DataFrame:
    """Races per season with the season's era."""
    return (races.where(F.col("year").isNotNull()).groupBy("year")
            .agg(F.count(F.lit(1)).alias("races"))
            .select(F.col("year").cast("int"), "races", era_label(F.col("year")).alias("race_era"))
            .orderBy("year"))


def points_distribution(results: DataFrame) -> DataFrame:
    """Frequency of each positive points value."""
    return (results.where(F.col("points") > 0).groupBy("points")
            .agg(F.count(F.lit(1)).alias("rows")).orderBy("points"))


def dnf_rate_by_era(results: DataFrame, races: DataFrame, status: DataFrame) -> DataFrame:
    """% of results per race era whose status is not exactly ``Finished``.

    Lapped cars and unknown statuses count as not finished here.
    """
    finished = status.where(F.col("status") == F.lit("Finished")).select("statusId") \
        .distinct().withColumn("_finished", F.lit(True))
    rows = (results.select("raceId", "statusId")
            .join(races.select("raceId", "year"), "raceId", "left")
            .join(F.broadcast(finished), "statusId", "left")
            .select(era_label(F.col("year")).alias("race_era"),
                    F.col("_finished").isNull().alias("_dnf")))
    return (rows.groupBy("race_era")
            .agg(F.count(F.lit(1)).alias("entries"), F.count_if("_dnf").alias("not_finished"))
            .select("race_era", "entries", F.col("not_finished").cast("bigint"),
                    (F.lit(100.0) * F.col("not_finished") / F.col("entries"))
                    .alias("pct_not_finished"))
            .orderBy("race_era"))


def top_teams_by_wins(results: DataFrame, constructors: DataFrame, n: int = 10) -> DataFrame:
    """The n constructor names with the most wins (names merged as stored)."""
    names = constructors.where(F.col("name").isNotNull()).select("constructorId", "name")
    wins = (results.where(F.col("positionOrder") == 1).select("constructorId")
            .join(names, "constructorId")
            .groupBy("name").agg(F.count(F.lit(1)).alias("wins")))
    return (wins.orderBy(F.col("wins").desc(), F.col("name").asc())
            .limit(n).select(F.col("name").alias("team"), "wins"))


def status_category_counts(dim_status: DataFrame) -> DataFrame:
    """Number of statuses in each category."""
    return (dim_status.groupBy("category").agg(F.count(F.lit(1)).alias("statuses"))
            .orderBy("category"))


def win_rate_by_grid(results: DataFrame, max_grid: int = 10) -> DataFrame:
    """% wins from each grid slot 1..max_grid over all seasons, no support threshold."""
    rows = results.where((F.col("grid") >= 1) & (F.col("grid") <= max_grid)
                         & F.col("positionOrder").isNotNull())
    return (rows.groupBy("grid")
            .agg(F.count(F.lit(1)).alias("entries"),
                 F.count_if(F.col("positionOrder") == 1).alias("_wins"))
            .select(F.col("grid").cast("int"), "entries",
                    (F.lit(100.0) * F.col("_wins") / F.col("entries")).alias("pct_win"))
            .orderBy("grid"))


def pit_stop_duration_profile(pit_stops: DataFrame, races: DataFrame,
                              long_stop_seconds: float = 60.0) -> DataFrame:
    """Per season: recorded stops, exact median and 90th percentile of stop seconds, and
    the % of stops longer than ``long_stop_seconds`` (stops in halted races). A stop
    delivered several times counts once."""
    stops = pit_stops.groupBy("raceId", "driverId", "stop").agg(F.min("milliseconds").alias("milliseconds"))
    seconds = (stops.select("raceId", (F.col("milliseconds") / F.lit(1000.0)).alias("s"))
               .where(F.col("s").isNotNull())
               .join(races.select("raceId", "year").where(F.col("year").isNotNull()), "raceId"))
    q = exact_percentiles(seconds, "s", [0.5, 0.9], group_by=["year"])
    counts = seconds.groupBy("year").agg(
        F.count(F.lit(1)).alias("stops"),
        F.count_if(F.col("s") > F.lit(long_stop_seconds)).alias("_long"))
    return (counts.join(q, "year")
            .select(F.col("year").cast("int"), "stops",
                    F.col("p")[0].alias("median_seconds"), F.col("p")[1].alias("p90_seconds"),
                    (F.lit(100.0) * F.col("_long") / F.col("stops")).alias("pct_long_stops"))
            .orderBy("year"))
