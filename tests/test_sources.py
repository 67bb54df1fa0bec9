"""Reading raw sources: CSV exports, declared types, and plans that prune."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from paddock.plans.load import loaded_warehouse
from paddock.sources.raw import read_source, source_inventory

# Made-up driver rows for the test, in the export's CSV layout.
DRIVERS_CSV = '''driverId,driverRef,number,code,forename,surname,dob,nationality
1,ann,44,ANN,Ann,"Alpha, Jr.",1980-01-31,\\N
2,bob,\\N,NA,Bob,Beta,31/06/1985,
3,cy,7.0,CYG,"Cy ""The Rocket""",Gamma,1990-02-29,Zarovian
'''


def test_csv_source_is_read_with_declared_types(spark, tmp_path):
    (tmp_path / "drivers.csv").write_text(DRIVERS_CSV)
    df = read_source(spark, str(tmp_path), "drivers")
    assert dict(df.dtypes)["driverId"] == "bigint" and dict(df.dtypes)["dob"] == "date"
    rows = {r.driverId: r for r in df.collect()}
    assert rows[1].surname == "Alpha, Jr." and rows[1].number == 44 and rows[1].nationality is None
    assert rows[1].dob == dt.date(1980, 1, 31)
    assert rows[2].number is None and rows[2].code is None and rows[2].dob is None
    assert rows[3].forename == 'Cy "The Rocket"' and rows[3].number is None
    assert rows[3].dob is None
    inventory = {r.source: r for r in source_inventory(spark, str(tmp_path)).collect()}
    assert inventory["drivers"].rows == 3 and inventory["drivers"].columns == 8


def test_absent_source_reads_as_none(spark, tmp_path):
    assert read_source(spark, str(tmp_path), "results") is None


def test_season_filter_prunes_fact_partitions(spark, sf_small):
    fact = loaded_warehouse(spark, sf_small).fact_result
    plan = fact.where(F.col("season") == 2023).select("points") \
        ._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(season" in plan and "= 2023)" in plan
    assert "ReadSchema: struct<points:decimal(5,2)>" in plan
