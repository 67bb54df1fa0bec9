"""Streaming jobs give the same final tables whatever the micro-batch
boundaries, and a restart from the checkpoint neither loses nor repeats input.

The tests cut the smallest tables into several files (in source order, or
resultId order for results), stream them one file per micro-batch, stop after
the first files, add the rest, restart from the same checkpoint, and compare
with a single-batch run.
"""

from __future__ import annotations

import math
import os
import time

import pyarrow.parquet as pq
import pytest

from paddock import jobs
from paddock.plans.load import loaded_warehouse
from paddock.sources.raw import read_source, require_source
from paddock.streaming import jobs as streams
from test_warehouse import base_tables, result, write_sources


def _cut(src: str, folder: str, parts: int, sort_by: str | None = None) -> list[str]:
    table = pq.read_table(src)
    if sort_by:
        table = table.sort_by(sort_by)
    size = math.ceil(table.num_rows / parts)
    paths = []
    base = time.time() - 1000
    for i in range(parts):
        path = os.path.join(folder, f"part-{i:03d}.parquet")
        pq.write_table(table.slice(i * size, size), path)
        os.utime(path, (base + i, base + i))
        paths.append(path)
    return paths


def _staged(tmp_path, sf_small, name, parts=4, sort_by=None):
    """All cut files in a hidden staging folder; ``release`` moves the next ones into view."""
    staging = tmp_path / f"{name}-staging"
    live = tmp_path / f"{name}-live"
    staging.mkdir()
    live.mkdir()
    files = _cut(os.path.join(sf_small, f"{name}.parquet"), str(staging), parts, sort_by)

    def release(count: int) -> None:
        for path in files[:count]:
            target = live / os.path.basename(path)
            if not target.exists():
                target.write_bytes(open(path, "rb").read())
                stamp = os.path.getmtime(path)
                os.utime(target, (stamp, stamp))
    return str(live), release


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def _run_twice(tmp_path, start):
    """Run a stream on two files, then restart it from its checkpoint on all four."""
    checkpoint = str(tmp_path / "checkpoint")
    output = str(tmp_path / "output")
    start(checkpoint, output, 2)
    start(checkpoint, output, 4)
    return output


@pytest.mark.parametrize("case", ["results_upsert", "standings", "lap_dedup", "pit_counts"])
def test_stream_is_independent_of_batches_and_restarts(spark, sf_small, tmp_path, case):
    if case in ("results_upsert", "standings"):
        live, release = _staged(tmp_path, sf_small, "results", sort_by="resultId")
    elif case == "lap_dedup":
        live, release = _staged(tmp_path, sf_small, "lap_times")
    else:
        live, release = _staged(tmp_path, sf_small, "pit_stops")
    wh = loaded_warehouse(spark, sf_small)
    races = require_source(spark, sf_small, "races")
    pits = read_source(spark, sf_small, "pit_stops")
    name = {"results_upsert": "results", "standings": "results", "lap_dedup": "lap_times",
            "pit_counts": "pit_stops"}[case]

    def start(checkpoint, output, files):
        release(files)
        stream = streams.source_stream(spark, live, name, max_files_per_trigger=1)
        # Compacting every second batch exercises reads that start from a compaction.
        if case == "results_upsert":
            streams.results_upsert(stream, wh, races, pits, output, checkpoint,
                                   compact_every=2).wait()
        elif case == "standings":
            streams.standings(stream, wh, races, output, checkpoint, compact_every=2).wait()
        elif case == "lap_dedup":
            streams.lap_times_dedup(stream, output, checkpoint).wait()
        else:
            streams.pit_stop_counts(stream, output, checkpoint, compact_every=2).wait()

    output = _run_twice(tmp_path, start)
    if case == "results_upsert":
        got = streams.read_results_upsert(spark, output)
        want = jobs.results_stream_upsert(spark, sf_small)
    elif case == "standings":
        got = streams.read_standings(spark, output)
        want = jobs.standings_stream(spark, sf_small)
        assert _rows(want) == _rows(jobs.final_standings_all_seasons(spark, sf_small))
    elif case == "lap_dedup":
        got = streams.read_lap_times_dedup(spark, output)
        want = jobs.lap_times_stream_dedup(spark, sf_small)
    else:
        got = streams.read_pit_stop_counts(spark, output)
        want = jobs.pit_stop_counts_stream(spark, sf_small)
    assert _rows(got) == _rows(want)
    assert got.count() > 0
    if case in ("results_upsert", "pit_counts"):
        assert any(name.startswith("compacted=") for name in os.listdir(output))


def test_a_replayed_compacting_batch_keeps_all_rows(spark, tmp_path):
    from paddock.streaming.keyed_table import KeyedTable
    adaptive = spark.conf.get("spark.sql.adaptive.enabled")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        table = KeyedTable(spark, str(tmp_path), ["k"], compact_every=2)
        batches = [spark.createDataFrame([(k, batch) for k in range(batch, batch + 3)], "k int, v int") for batch in range(4)]
        for batch in (0, 1, 2, 2, 3):
            table.write_batch(batches[batch], batch)
        assert {r.k: r.v for r in table.read().collect()} == {0: 0, 1: 1, 2: 2, 3: 3, 4: 3, 5: 3}
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", adaptive)


def test_standings_state_holds_one_row_per_entry(spark, tmp_path):
    """A driver's season is spread over the state, and the first delivery of an entry counts."""
    results = [result(n, race, driver, points=points) for n, (race, driver, points) in enumerate(
        [(10, 1, 10.0), (10, 2, 6.0), (11, 1, 4.0), (11, 2, 9.0), (11, 1, 25.0)], start=1)]
    source = write_sources(tmp_path / "sources", base_tables(results))
    output = str(tmp_path / "output")
    run = streams.standings(streams.source_stream(spark, f"{source}/results.parquet", "results"), loaded_warehouse(spark, source),
                            require_source(spark, source, "races"), output, str(tmp_path / "checkpoint"))
    state = run.wait().recentProgress[0]["stateOperators"][0]
    assert state["numRowsTotal"] == 4
    assert [(r["rank"], float(r["running_points"])) for r in streams.read_standings(spark, output).collect()] == [(1, 15.0), (2, 14.0)]
