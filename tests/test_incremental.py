"""Merging later deliveries into a stored warehouse. All rows are made up for the test."""

from __future__ import annotations

from paddock.plans import load
from paddock.plans.warehouse import TABLES, read_warehouse_sources

from test_warehouse import base_tables, result, write_sources


def stored_rows(wh) -> dict[str, list]:
    return {name: sorted(map(tuple, wh.table(name).collect()), key=str) for name in TABLES}


def test_known_rows_keep_their_keys_when_lower_ids_arrive(spark, tmp_path):
    root = str(tmp_path / "store")
    early = base_tables([result(1, 10, 2, team=2, points=5.0), result(2, 10, 3, team=2, order=2)])
    early["drivers"] = early["drivers"][1:]
    early["races"] = early["races"][:1]
    load.load_sources(spark, read_warehouse_sources(spark, write_sources(tmp_path / "one", early)), root, validate=False)
    before = load.open_warehouse(spark, root)
    assert {r.driver_id: r.driver_sk for r in before.dim_driver.collect()} == {2: 1, 3: 2}

    # Driver 1 arrives after drivers 2 and 3, a result of driver 2 is corrected, and driver 3 has left the source.
    late = base_tables([result(1, 10, 2, team=2, points=5.0), result(5, 10, 2, team=1, points=8.0), result(4, 11, 1, points=3.0)],
                       pit_stops=[(11, 1, 1, 20, "\\N", "22.0", 22000)], extra_drivers=[(0, "zed", "\\N", "\\N", "Zed", "Zero", "\\N", "Z")])
    late["drivers"] = [d if d[0] != 2 else (*d[:4], "Robert", *d[5:]) for d in late["drivers"] if d[0] != 3]
    sources = read_warehouse_sources(spark, write_sources(tmp_path / "two", late))
    merged, report = load.merge_delivery(spark, sources, root)
    drivers = {r.driver_id: (r.driver_sk, r.driver_name) for r in merged.warehouse.dim_driver.collect()}
    assert drivers == {2: (1, "Robert Beta"), 3: (2, "Cy Gamma"), 0: (3, "Zed Zero"), 1: (4, "Ann Alpha")}
    assert {(r.natural_id, r.sk, r.added) for r in report.where("table_name = 'dim_driver'").collect()} == {
        (2, 1, False), (3, 2, False), (0, 3, True), (1, 4, True)}
    facts = {(r.driver_sk, r.race_sk): (r.result_id, float(r.points), r.stops) for r in merged.warehouse.fact_result.collect()}
    assert facts == {(1, 1): (5, 8.0, 0), (2, 1): (2, 0.0, 0), (4, 2): (4, 3.0, 1)}
    loaded = {r.driver_sk: r.loaded_at for r in merged.warehouse.fact_result.collect()}
    assert loaded[1] == loaded[2] < loaded[4]

    again, report = load.merge_delivery(spark, sources, root)
    assert stored_rows(again.warehouse) == stored_rows(merged.warehouse)
    assert report.where("added").isEmpty()


def test_readers_keep_the_old_tables_until_a_merge_is_complete(spark, tmp_path, monkeypatch):
    root = str(tmp_path / "store")
    folder = write_sources(tmp_path / "one", base_tables([result(1, 10, 2)]))
    load.warehouse_load(spark, folder, root, validate=False)
    before = stored_rows(load.open_warehouse(spark, root))

    def stop(*_args):
        raise RuntimeError("stopped")
    monkeypatch.setattr(load, "merge_last_delivery", stop)
    later = read_warehouse_sources(spark, write_sources(tmp_path / "two", base_tables([result(9, 11, 1)])))
    try:
        load.merge_delivery(spark, later, root)
    except RuntimeError:
        pass
    assert stored_rows(load.open_warehouse(spark, root)) == before
