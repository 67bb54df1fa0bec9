"""Copying the warehouse into a relational database, tested against an
in-process Derby database (no server, no port)."""

from __future__ import annotations

import uuid

from paddock.plans.load import loaded_warehouse
from paddock.sources.jdbc import AUDIT_COLUMNS, read_table, relational_export, same_rows

DERBY = {"driver": "org.apache.derby.jdbc.EmbeddedDriver"}


def test_export_replaces_content_and_reads_back(spark, sf_small):
    wh = loaded_warehouse(spark, sf_small)
    url = f"jdbc:derby:memory:paddock{uuid.uuid4().hex[:8]};create=true"
    first = {r.table_name: r for r in relational_export(wh, url, DERBY, batch_size=500).collect()}
    second = {r.table_name: r for r in relational_export(wh, url, DERBY, batch_size=500).collect()}
    for name, row in second.items():
        assert row.rows_written == row.rows_read_back == first[name].rows_written
        assert row.rows_written == wh.table(name).count()
    back = read_table(spark, url, "dim_driver", DERBY)
    back = back.toDF(*[c.lower() for c in back.columns])
    assert same_rows(wh.dim_driver, back)
    fact = wh.fact_result.drop(*[c for c in AUDIT_COLUMNS if c in wh.fact_result.columns])
    fact_back = read_table(spark, url, "fact_result", DERBY)
    assert same_rows(fact, fact_back.toDF(*[c.lower() for c in fact_back.columns]))
