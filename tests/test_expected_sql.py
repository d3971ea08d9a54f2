"""Every operator that has a plain-SQL statement of its result must match it, on the small
scale and on the copy of the tables with nulls, repeated rows and repeated keys."""

from __future__ import annotations

import pytest

from compare import assert_same
from portolan.expected import all_expected_sql
from portolan.plans import jobs, upkeep

STATEMENTS = all_expected_sql()


@pytest.mark.parametrize("name", sorted(STATEMENTS))
@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_matches_statement(spark, data_root, name, folder):
    path = f"{data_root}/{folder}"
    job = getattr(jobs, name, None) or getattr(upkeep, name)
    assert_same(job(spark, path), path, STATEMENTS[name])
