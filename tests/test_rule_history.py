import pytest

from dimloom.plans import rule_history as rh
from dimloom.plans import rule_history_sql as sql
from tests.oracle import assert_same, duck

TABLES = ["rule_events", "dim_article", "dim_raw", "dim_article_color", "raw_order"]


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def root(request, data_dir):
    import os

    return os.path.join(data_dir, request.param)


def test_status_summary_matches_reference_sql(spark, root):
    con = duck(root, TABLES)
    assert_same(rh.status_history_summary(spark, root), con, sql.STATUS_HISTORY_SUMMARY_SQL)


def test_fact_rows_match_reference_sql(spark, root):
    con = duck(root, TABLES)
    fact = rh.full_build(spark, root).select(*[c for c in rh.FACT_COLUMNS if c not in ("load_date", "load_user")])
    assert_same(fact, con, sql.FACT_ROWS_SQL)
