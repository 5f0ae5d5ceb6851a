"""Every job with reference SQL equals it, as a multiset, on the small and the odd-row data sets."""

import pytest

from reclaim import jobs
from reclaim.plans.reference_sql import SQL
from tests.conftest import data_dir
from tests.reference import diff, duckdb_over


@pytest.mark.parametrize("sf", ["odd", "sf0.001"])
@pytest.mark.parametrize("name", sorted(SQL))
def test_job_matches_reference(spark, name, sf):
    root = data_dir(sf)
    problem = diff(getattr(jobs, name)(spark, root), duckdb_over(root), SQL[name])
    assert problem is None, problem
