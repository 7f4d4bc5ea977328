"""Every query with reference SQL returns the same rows as that SQL run by
DuckDB over the same tables, on the dirty copy and at a small scale."""

import pytest

from pitlane.plans import pipelines, roundtrips
from pitlane.plans import queries as q
from pitlane.plans.reference import REFERENCE_SQL
from tests.compare import assert_same, duckdb_for
from tests.conftest import data_dir, odd_dir

# Queries whose input is staged outside the library (the stream query) are
# covered by their own tests.
NAMES = sorted(n for n in REFERENCE_SQL if any(hasattr(m, n) for m in (q, pipelines, roundtrips)))


def job(name):
    for module in (q, pipelines, roundtrips):
        if hasattr(module, name):
            return getattr(module, name)
    raise KeyError(name)


@pytest.fixture(scope="module")
def odd():
    root = odd_dir()
    return root, duckdb_for(root)


@pytest.fixture(scope="module")
def small():
    root = data_dir("sf0.001")
    return root, duckdb_for(root)


@pytest.mark.parametrize("name", NAMES)
def test_matches_reference_on_dirty_tables(spark, odd, name):
    root, con = odd
    assert_same(job(name)(spark, root), con, REFERENCE_SQL[name], name)


@pytest.mark.parametrize("name", ["tyre_event_performance", "dim_sessions", "fantasy_scores_build", "channel_merge"])
def test_matches_reference_small(spark, small, name):
    root, con = small
    assert_same(job(name)(spark, root), con, REFERENCE_SQL[name], name)
