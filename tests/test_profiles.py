"""Queries without a SQL statement, against brute-force answers computed with
pandas and numpy straight from the Parquet files."""

from __future__ import annotations

import math
import os
import re

import numpy as np
import pandas as pd
import pyarrow.parquet as pq

from paddock import jobs
from paddock.functions.parsing import NULL_TOKENS
from paddock.schemas import RAW_SCHEMAS, SOURCE_NAMES
from paddock.sources.raw import TRUNCATED_COLUMNS

INT_TEXT = re.compile(r"^\s*[+-]?\d+\s*$")
DATE_TEXT = re.compile(r"^\d{4}-\d{2}-\d{2}$")


def _typed_nulls(series: pd.Series, table: str, column: str, dtype: str) -> pd.Series:
    """Whether each value is NULL once read with its declared type (brute force)."""
    if series.dtype != object:
        return series.isna()
    text = series.where(~series.isin(NULL_TOKENS))
    if dtype == "string":
        return text.isna()
    if dtype == "date":
        ok = text.map(lambda v: isinstance(v, str) and bool(DATE_TEXT.match(v)))
        parsed = pd.to_datetime(text.where(ok), format="%Y-%m-%d", errors="coerce")
        return parsed.isna()
    if (table, column) in TRUNCATED_COLUMNS or dtype == "double":
        return pd.to_numeric(text, errors="coerce").isna()
    return ~text.map(lambda v: isinstance(v, str) and bool(INT_TEXT.match(v)))


def _null_frame(folder: str, table: str) -> pd.DataFrame:
    raw = pq.read_table(os.path.join(folder, f"{table}.parquet")).to_pandas()
    return pd.DataFrame({c: _typed_nulls(raw[c], table, c, t) for c, t in RAW_SCHEMAS[table]})


def test_null_profile_matches_brute_force(spark, odd_dir):
    nulls = _null_frame(odd_dir, "results")
    want = {c: 100.0 * n / len(nulls) for c, n in nulls.sum().items() if n > 0}
    got = {r.column_name: (r.pct_null, r.flagged)
           for r in jobs.null_profile(spark, odd_dir).collect()}
    assert set(got) == set(want)
    for column, pct in want.items():
        assert math.isclose(got[column][0], pct, rel_tol=1e-12)
        assert got[column][1] == (pct > 10)


def test_table_coverage_matches_brute_force(spark, odd_dir):
    got = {r.source: r for r in jobs.table_coverage(spark, odd_dir).collect()}
    assert set(got) == set(SOURCE_NAMES)
    for table in SOURCE_NAMES:
        nulls = _null_frame(odd_dir, table)
        row = got[table]
        assert row.rows == len(nulls) and row.columns == nulls.shape[1]
        assert row.columns_with_nulls == int((nulls.sum() > 0).sum())
        assert math.isclose(row.pct_null_cells,
                            100.0 * nulls.values.sum() / nulls.size, rel_tol=1e-12)


def test_source_inventory_lists_every_file(spark, sf_small):
    got = {r.source: r for r in jobs.source_inventory(spark, sf_small).collect()}
    files = sorted(f for f in os.listdir(sf_small) if f.endswith(".parquet"))
    assert sorted(got) == [f[: -len(".parquet")] for f in files]
    for f in files:
        meta = pq.ParquetFile(os.path.join(sf_small, f))
        row = got[f[: -len(".parquet")]]
        assert row.column_names == meta.schema_arrow.names
        assert row.rows == meta.metadata.num_rows and row.columns == len(meta.schema_arrow)


def test_extract_sources_reports_every_source(spark, sf_small):
    got = {r.source: r for r in jobs.extract_sources(spark, sf_small).collect()}
    assert set(got) == set(SOURCE_NAMES)
    for name in SOURCE_NAMES:
        meta = pq.ParquetFile(os.path.join(sf_small, f"{name}.parquet"))
        assert got[name].present and got[name].rows == meta.metadata.num_rows


def test_lap_time_trim_approx_rank_bound_and_exact_counts(spark, sf_mid):
    ms = pq.read_table(os.path.join(sf_mid, "lap_times.parquet"),
                       columns=["milliseconds"]).column(0).to_numpy(zero_copy_only=False)
    seconds = np.sort(ms[~pd.isna(ms)].astype(float) / 1000.0)
    n = len(seconds)
    row = jobs.lap_time_trim_approx(spark, sf_mid).first()
    assert row.total == n
    for p, target in ((row.p_lo, 0.01 * n), (row.p_hi, 0.99 * n)):
        first_rank = np.searchsorted(seconds, p, "left") + 1
        last_rank = np.searchsorted(seconds, p, "right")
        assert first_rank <= last_rank, "the bound is a value of the data"
        assert first_rank - 0.001 * n <= target <= last_rank + 0.001 * n
    assert row.below == int((seconds < row.p_lo).sum())
    assert row.above == int((seconds > row.p_hi).sum())
    assert row.kept + row.below + row.above == n


def test_approximate_headline_counts_within_five_percent(spark, sf_mid):
    exact = jobs.warehouse_kpis(spark, sf_mid).first()
    approx = jobs.warehouse_kpis_approx(spark, sf_mid).first()
    for name in ("drivers", "teams", "races", "circuits"):
        assert abs(approx[name] - exact[name]) <= 0.05 * exact[name]
    assert (approx.first_year, approx.last_year) == (exact.first_year, exact.last_year)
