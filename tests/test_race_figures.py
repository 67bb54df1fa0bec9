"""Lap, stop and catalog figures on small hand-built rows."""

from __future__ import annotations

import logging

import pytest
from pyspark.sql import functions as F

from paddock.plans.laps import laps_led_by_season
from paddock.plans.profiling import pit_stop_duration_profile
from paddock.schemas import DIM_TEAM, FACT_LINEAGE, FACT_RESULT
from paddock.sources.store import catalog_columns, register_catalog


def test_led_laps_runs_and_shares(spark):
    laps = [(1, 7, lap, 1) for lap in (1, 2, 3, 6, 7)] + [(1, 7, 7, 1), (1, 8, 4, 1), (1, 8, 5, 2), (2, 7, 1, 1), (9, 7, 1, 1)]
    got = laps_led_by_season(
        spark.createDataFrame(laps, "raceId long, driverId long, lap int, position int"),
        spark.createDataFrame([(1, 2001), (2, 2001)], "raceId long, year int"),
        spark.createDataFrame([(7, "Ada", None)], "driverId long, forename string, surname string"))
    rows = sorted((r.driver_id, r.driver, r.laps_led, r.races_led, float(r.pct_led), r.longest_run) for r in got.collect())
    assert rows == [(7, "Ada", 6, 2, 85.7, 3), (8, None, 1, 1, 14.3, 1)]


def test_a_repeated_stop_counts_once(spark):
    races = spark.createDataFrame([(1, 2001)], "raceId long, year int")
    stops = [(1, 7, 1, 20_000), (1, 7, 2, 30_000), (1, 8, 1, 70_000)]
    schema = "raceId long, driverId long, stop int, milliseconds long"
    once, twice = (pit_stop_duration_profile(spark.createDataFrame(rows, schema), races).collect()
                   for rows in (stops, stops + stops[:1]))
    assert once == twice
    assert (once[0].stops, once[0].median_seconds) == (3, 30.0)


def test_catalog_lists_columns_in_order(spark, tmp_path, caplog):
    declared = ", ".join(f"{name} {kind}" for name, kind in DIM_TEAM)
    spark.createDataFrame([], declared).write.parquet(str(tmp_path / "teams"))
    register_catalog(spark, "catalog_test", {"dim_team": str(tmp_path / "teams")})
    rows = [tuple(r) for r in catalog_columns(spark, "catalog_test").collect()]
    assert rows == [("dim_team", i, name, kind) for i, (name, kind) in enumerate(DIM_TEAM, 1)]
    with caplog.at_level(logging.WARNING):
        assert catalog_columns(spark, "no_such_namespace").isEmpty()
    assert "no_such_namespace" in caplog.text


def test_a_stopped_registration_leaves_one_whole_load(spark, tmp_path, monkeypatch):
    def load(number: int) -> dict[str, str]:
        paths = {}
        for table, spec in (("dim_team", DIM_TEAM), ("fact_result", FACT_RESULT + FACT_LINEAGE)):
            paths[table] = str(tmp_path / f"{table}-{number}")
            row = spark.range(number).select(*[F.lit(number if name in ("team_sk", "season") else None).cast(kind).alias(name)
                                               for name, kind in spec])
            writer = row.write.partitionBy("season") if table == "fact_result" else row.write
            writer.parquet(paths[table])
        return paths

    def shown() -> list[tuple]:
        return [tuple(spark.sql(f"SELECT count(*), max(team_sk) FROM switch_test.{t}").first()) for t in ("dim_team", "fact_result")]

    register_catalog(spark, "switch_test", load(1))
    assert shown() == [(1, 1), (1, 1)]
    run, two = type(spark).sql, load(2)

    def stops(session, text, *args, **kwargs):
        if stop_at in text:
            raise RuntimeError("stopped")
        return run(session, text, *args, **kwargs)
    monkeypatch.setattr(type(spark), "sql", stops)
    for stop_at in ("`fact_result_loads` ADD", "INSERT INTO"):
        with pytest.raises(RuntimeError):
            register_catalog(spark, "switch_test", two)
        assert shown() == [(1, 1), (1, 1)]
    stop_at = "nothing"
    register_catalog(spark, "switch_test", two)
    assert shown() == [(2, 2), (2, 2)]
    assert spark.table("switch_test.fact_result").where("season = 2").count() == 2
    assert spark.table("switch_test.dim_team").where("loaded_at is null").isEmpty()
    assert {c.name: c.description for c in spark.catalog.listColumns("switch_test.fact_result")}["grid"].startswith("Starting slot")
