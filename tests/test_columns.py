"""Column names and types of every job's result, as columns.txt lists them."""

from __future__ import annotations

from pathlib import Path

import pytest

from paddock import jobs

EXPECTED = dict(line.split(": ", 1) for line in Path(__file__).with_name("columns.txt").read_text().splitlines())


@pytest.mark.parametrize("name", sorted(EXPECTED))
def test_columns_have_their_declared_types(spark, sf_small, name):
    found = getattr(jobs, name)(spark, sf_small).dtypes
    assert ", ".join(f"{column} {kind}" for column, kind in found) == EXPECTED[name]
