"""The dimensional build, loads, upserts and checks on small hand-built sources.

All names, ids and results below are made up for the tests.
"""

from __future__ import annotations

import os
import warnings
from decimal import Decimal

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from paddock.plans import championship, load, quality, teams
from paddock.plans.fact import FACT_COLUMNS
from paddock.plans.warehouse import Warehouse, plan_warehouse
from paddock.sources.raw import extract_sources
from paddock.sources.store import TableStore

T = {
    "circuits": ("circuitId:int64 circuitRef:string name:string location:string country:string "
                 "lat:double lng:double"),
    "finish_status": "statusId:int64 status:string",
    "drivers": ("driverId:int64 driverRef:string number:string code:string forename:string "
                "surname:string dob:string nationality:string"),
    "constructors": "constructorId:int64 constructorRef:string name:string nationality:string",
    "races": "raceId:int64 year:int32 round:int32 circuitId:int64 name:string date:string time:string",
    "results": ("resultId:int64 raceId:int64 driverId:int64 constructorId:int64 number:string "
                "grid:int32 position:string positionText:string positionOrder:int32 points:double "
                "laps:int32 time:string milliseconds:string fastestLapTime:string statusId:int64"),
    "pit_stops": ("raceId:int64 driverId:int64 stop:int32 lap:int32 time:string duration:string "
                  "milliseconds:int64"),
    "constructor_results": ("constructorResultsId:int64 raceId:int64 constructorId:int64 "
                            "points:double status:string"),
}


def _schema(spec: str) -> pa.Schema:
    types = {"int64": pa.int64(), "int32": pa.int32(), "string": pa.string(), "double": pa.float64()}
    return pa.schema([(f.split(":")[0], types[f.split(":")[1]]) for f in spec.split()])


def write_sources(folder, tables: dict[str, list[tuple]]) -> str:
    os.makedirs(folder, exist_ok=True)
    for name, rows in tables.items():
        schema = _schema(T[name])
        cols = list(zip(*rows)) if rows else [[] for _ in schema.names]
        table = pa.table({n: pa.array(list(c), type=schema.field(n).type)
                          for n, c in zip(schema.names, cols)}, schema=schema)
        pq.write_table(table, os.path.join(folder, f"{name}.parquet"))
    return str(folder)


def result(rid, race, driver, team=1, grid=1, order=1, points=0.0, status=1, ms="\\N"):
    return (rid, race, driver, team, "1", grid, str(order), str(order), order, points, 50, "\\N",
            ms, "\\N", status)


def base_tables(results, pit_stops=(), extra_drivers=()):
    return {
        "circuits": [(1, "one", "Ring One", "Town", "Land", 1.5, 2.5)],
        "finish_status": [(1, "Finished"), (2, "Engine"), (3, "+1 Lap")],
        "drivers": [(1, "ann", "\\N", "\\N", "Ann", "Alpha", "1980-01-01", "X"),
                    (2, "bob", "7", "BOB", "Bob", "Beta", "1985-05-05", "Y"),
                    (3, "cy", "\\N", "\\N", "Cy", "Gamma", "\\N", "Z"),
                    *extra_drivers],
        "constructors": [(1, "red", "Red", "X"), (2, "blue", "Blue", "Y"), (3, "idle", "Idle", "Z")],
        "races": [(10, 2023, 1, 1, "First GP", "2023-03-01", "\\N"),
                  (11, 2023, 2, 1, "Second GP", "2023-04-01", "\\N"),
                  (12, 2023, 3, 1, "Third GP", "2023-05-01", "\\N")],
        "results": list(results),
        "pit_stops": list(pit_stops),
        "constructor_results": [(1, 10, 1, 10.0, "\\N"), (2, 11, 2, 5.0, "\\N")],
    }


@pytest.fixture
def folder(tmp_path):
    rows = [
        result(1, 10, 1, points=25.0), result(2, 10, 2, order=2, points=25.0),
        result(3, 10, 3, order=3, points=10.0),
        result(4, 11, 1, points=5.0), result(5, 11, 3, order=2, points=8.0),
        result(6, 12, 1, points=1.0), result(7, 12, 2, order=2, points=2.0),
        result(8, 12, 3, order=3, points=3.0),
        result(9, 10, 1, points=99.0),          # a later correction: the load keeps row 1
        result(9, 10, 1, points=99.0),          # delivered twice verbatim
        result(10, 10, 42, points=1.0),         # unknown driver: unresolved
    ]
    stops = [(10, 1, 1, 5, "t", "20.0", 20000), (10, 1, 2, 30, "t", "21.0", 21000)]
    return write_sources(tmp_path / "src", base_tables(rows, stops))


def test_fact_keeps_first_delivery_and_drops_unresolved(spark, folder):
    wh, build = plan_warehouse(spark, folder)
    fact = {(r.driver_sk, r.race_sk): r for r in wh.fact_result.collect()}
    assert len(fact) == 8
    assert fact[(1, 1)].points == Decimal("25.00") and fact[(1, 1)].stops == 2
    assert fact[(2, 1)].stops == 0
    assert build.report() == {"raw_rows": 11, "loaded": 8, "unresolved": 1, "duplicates": 2}


def test_dimensions(spark, folder):
    wh = Warehouse.from_sources(spark, folder)
    drivers = {r.driver_id: r for r in wh.dim_driver.collect()}
    assert [drivers[i].driver_sk for i in (1, 2, 3)] == [1, 2, 3]
    assert drivers[2].number == 7 and drivers[1].number is None and drivers[3].birth_date is None
    eras = {r.team_id: r.team_era for r in wh.dim_team.collect()}
    assert eras == {1: "Era hibrida 2014+", 2: "Era hibrida 2014+", 3: None}


def test_team_era_unknown_without_helper_tables(spark, tmp_path, folder):
    tables = base_tables([result(1, 10, 1)])
    del tables["constructor_results"]
    src = write_sources(tmp_path / "no_cr", tables)
    eras = {r.team_era for r in Warehouse.from_sources(spark, src).dim_team.collect()}
    assert eras == {"Desconocido"}


def test_championship_ties_and_skipped_rounds(spark, folder):
    wh = Warehouse.from_sources(spark, folder)
    rows = championship.championship_progression(wh, 2023, top=5).collect()
    first = sorted((r.driver, r.rank) for r in rows if r.round == 1)
    assert first == [("Ann Alpha", 1), ("Bob Beta", 1), ("Cy Gamma", 3)]
    bob = [(r.round, r.running_points, r.change) for r in rows if r.driver == "Bob Beta"]
    assert bob == [(1, Decimal("25.00"), Decimal("25.00")), (3, Decimal("27.00"), Decimal("-23.00"))]
    final = championship.final_standings(wh, 2023).collect()
    assert [(r.rank, r.driver) for r in final] == [(1, "Ann Alpha"), (2, "Bob Beta"), (3, "Cy Gamma")]


def test_shared_names_form_one_series(spark, tmp_path):
    twin = (4, "ann2", "\\N", "\\N", "Ann", "Alpha", "\\N", "X")
    rows = [result(1, 10, 1, points=10.0), result(2, 10, 4, order=2, points=5.0),
            result(3, 11, 4, points=7.0)]
    src = write_sources(tmp_path / "twin", base_tables(rows, extra_drivers=[twin]))
    rows = championship.championship_progression(Warehouse.from_sources(spark, src), 2023).collect()
    assert sorted((r.round, r.running_points) for r in rows) == [
        (1, Decimal("10.00")), (1, Decimal("15.00")), (2, Decimal("22.00"))]


def test_season_view_fails_on_empty_season(spark, folder):
    wh = Warehouse.from_sources(spark, folder)
    with pytest.raises(ValueError, match="1999"):
        teams.season_summary_view(spark, wh, 1999)
    assert teams.season_team_summary(wh, 1999).count() == 0
    assert teams.season_summary_view(spark, wh, 2023).count() == 1


def test_checks_report_duplicates(spark, folder):
    wh = Warehouse.from_sources(spark, folder)
    sources, _ = extract_sources(spark, folder)
    report = {(r.check, r.subject): r for r in quality.validate_warehouse(sources, wh).collect()}
    assert report[("row_count", "fact_result")].expected == 11
    assert report[("row_count", "fact_result")].actual == 8
    assert not report[("all", "warehouse")].passed and report[("all", "warehouse")].actual == 1
    dup = Warehouse(**{**wh.tables(), "dim_team": wh.dim_team.unionByName(
        wh.dim_team.where("team_id = 1")).unionByName(wh.dim_team.where("team_id = 1"))})
    unique = {r.subject: r.actual for r in quality.check_unique(dup).collect()}
    assert unique["dim_team(team_id)"] == 1 and unique["fact_result(driver_sk,race_sk)"] == 0


def test_absent_source_is_reported(spark, folder):
    with warnings.catch_warnings(record=True) as caught:
        warnings.simplefilter("always")
        _, report = extract_sources(spark, folder, ["drivers", "qualifying"])
    rows = {r.source: r for r in report.collect()}
    assert rows["qualifying"].present is False and rows["qualifying"].rows == 0
    assert rows["drivers"].rows == 3 and rows["drivers"].columns == 8
    assert any("qualifying" in str(w.message) for w in caught)


def _contents(wh: Warehouse) -> dict:
    out = {}
    for name, df in wh.tables().items():
        cols = [c for c in df.columns if c != "loaded_at"]
        out[name] = sorted(tuple(r) for r in df.select(*cols).collect())
    return out


def test_load_twice_and_reload_after_stop_give_the_same_tables(spark, folder, tmp_path):
    root = str(tmp_path / "wh")
    first = load.warehouse_load(spark, folder, root)
    assert not first.passed
    once = _contents(first.warehouse)
    again = load.warehouse_load(spark, folder, root)
    assert _contents(again.warehouse) == once
    # A stopped run: a fact snapshot folder without its commit marker.
    partial = os.path.join(root, "fact_result", "v-99990101T000000000000-stopped")
    os.makedirs(os.path.join(partial, "season=2023"))
    pq.write_table(pa.table({"driver_sk": [1]}), os.path.join(partial, "season=2023", "part-0.parquet"))
    store = TableStore(spark, root)
    assert [s.path for s in store.partial_snapshots("fact_result")][-1].endswith("stopped")
    assert _contents(load.open_warehouse(spark, root)) == once
    rerun = load.reload_after_stop(spark, folder, root)
    assert _contents(rerun.warehouse) == once
    summary = {r.table_name: r.rows for r in rerun.summary().collect()}
    assert summary["fact_result"] == 8 and summary["dim_driver"] == 3


def test_upsert_last_delivery_wins_and_keeps_load_time(spark, folder, tmp_path):
    root = str(tmp_path / "up")
    loaded = load.warehouse_load(spark, folder, root, validate=False)
    before = {(r.driver_sk, r.race_sk): r for r in loaded.warehouse.fact_result.collect()}
    new = load.fact_upsert(spark, folder, root)
    after = {(r.driver_sk, r.race_sk): r for r in new.collect()}
    assert set(after) == set(before)
    assert after[(1, 1)].points == Decimal("99.00") and after[(1, 1)].result_id == 9
    assert after[(1, 1)].loaded_at == before[(1, 1)].loaded_at
    assert after[(2, 1)] == before[(2, 1)]
    again = load.fact_upsert(spark, folder, root)
    assert sorted(tuple(r[c] for c in FACT_COLUMNS) for r in again.collect()) == \
        sorted(tuple(r[c] for c in FACT_COLUMNS) for r in after.values())


def test_load_registers_catalog_tables(spark, folder, tmp_path):
    root = str(tmp_path / "cat")
    load.warehouse_load(spark, folder, root, namespace="paddock_test", validate=False)
    load.warehouse_load(spark, folder, root, namespace="paddock_test", validate=False)
    rows = spark.sql("SELECT season, count(*) AS n FROM paddock_test.fact_result "
                     "WHERE season = 2023 GROUP BY season").collect()
    assert [(r.season, r.n) for r in rows] == [(2023, 8)]
    assert spark.sql("SELECT count(*) FROM paddock_test.dim_driver").first()[0] == 3
