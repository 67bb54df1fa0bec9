"""Analyst SQL over the warehouse, with named parameters.

The six tables are exposed as session views under their own names, and the
statement runs through ``spark.sql`` with bound ``:name`` parameters, so
values never need quoting into the text and Catalyst sees literals it can
fold and push down.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from paddock.plans.warehouse import Warehouse

# Points, wins and podiums per team in one season, for teams above a points
# threshold: a typical analyst statement with chained subqueries.
TEAM_SEASON_SQL = """
WITH season_rows AS (
  SELECT team_sk, points, finish FROM fact_result WHERE season = :season
), per_team AS (
  SELECT t.team_name AS team,
         CAST(SUM(s.points) AS DECIMAL(15,2)) AS points,
         COUNT_IF(s.finish = 1) AS wins,
         COUNT_IF(s.finish <= 3) AS podiums
  FROM season_rows s JOIN dim_team t ON s.team_sk = t.team_sk
  GROUP BY t.team_name
)
SELECT team, points, wins, podiums FROM per_team
WHERE points >= :min_points
ORDER BY points DESC, team
"""


def run_sql(spark: SparkSession, wh: Warehouse, text: str,
            params: dict[str, object] | None = None) -> DataFrame:
    """Run ``text`` against the warehouse tables with named parameters bound."""
    wh.register_views()
    return spark.sql(text, args=params or {})
