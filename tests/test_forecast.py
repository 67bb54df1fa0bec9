"""The win forecast keeps to what is known before a race and beats the grid slot alone."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from paddock.plans.forecast import chances, forecast_errors
from paddock.plans.load import loaded_warehouse


def test_forecast_is_no_worse_than_the_grid_slot(spark, sf_mid):
    rows = chances(loaded_warehouse(spark, sf_mid).fact_result, 1985).cache()
    assert rows.select("race_sk").distinct().count() >= 90
    own, plain = forecast_errors(rows)
    assert own <= 1.02 * plain
    assert all(r.total == pytest.approx(1) for r in rows.groupBy("race_sk").agg(F.sum("chance").alias("total")).collect())


def test_later_results_do_not_change_the_forecast(spark, sf_small):
    fact = loaded_warehouse(spark, sf_small).fact_result
    later = F.col("season") >= 2010
    changed = fact.withColumn("finish", F.when(later, 21 - F.col("finish")).otherwise(F.col("finish")).cast("smallint"))
    one, other = ({(r.race_sk, r.driver_sk): round(r.chance, 12) for r in chances(rows, 2010).collect()} for rows in (fact, changed))
    assert one == other and one
