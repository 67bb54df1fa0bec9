"""Running totals do not depend on how series are cut into blocks."""

from __future__ import annotations

from paddock.plans.championship import _season_entries, running_points
from paddock.plans.load import loaded_warehouse


def test_block_size_does_not_change_running_totals(spark, sf_mid):
    entries = _season_entries(loaded_warehouse(spark, sf_mid), None)
    one_block = sorted(tuple(r) for r in running_points(entries, 10 ** 12).collect())
    per_race = sorted(tuple(r) for r in running_points(entries, 1).collect())
    every_few = sorted(tuple(r) for r in running_points(entries, 7).collect())
    assert one_block == per_race == every_few
    assert len(one_block) == entries.count()
