"""Check that every query with a SQL equivalent returns the same rows as DuckDB."""

import pytest

from heliospark.queries import catalogue, loads, publishing, sql, streams
from tests.support import assert_same_rows, run_sql, write_tables

QUERIES = {
    name: query for name, query in catalogue().items() if sql.has_statement(name)
}

# The jobs run by these query modules have their own test modules for sample and empty input.
JOB_TOPICS = {module.__name__ for module in (loads, publishing, streams)}
REPORTS = [
    name for name, query in QUERIES.items() if query.__module__ not in JOB_TOPICS
]


def assert_matches_sql(spark, name, data_dir):
    result = QUERIES[name](spark, data_dir).toArrow()
    assert_same_rows(result, run_sql(sql.get_statement(name), data_dir))
    return result


@pytest.mark.parametrize("name", QUERIES)
def test_matches_sql_on_edge_cases(spark, awkward_dir, name):
    assert assert_matches_sql(spark, name, awkward_dir).num_rows > 0


@pytest.mark.parametrize("name", [*REPORTS, "daily_refresh"])
def test_matches_sql_on_sample_data(spark, data_root, name):
    assert_matches_sql(spark, name, f"{data_root}/sf0.001")


@pytest.mark.parametrize(
    "name",
    [
        "archive_merge_by_month",
        "archive_merge_counts",
        "archive_summary",
        "build_warehouse_models",
        "current_conditions",
        "event_chains",
        "event_timeline",
        "export_monthly_documents",
        "export_timeline_pages",
        "month_calendar",
        "publish_outlook",
        "refresh_after_warehouse_loss",
        "resume_stopped_loads",
        "storm_source_flares",
        "stream_live_outlook",
        "stream_storm_episodes",
        "warehouse_quality_report",
    ],
)
def test_matches_sql_on_empty_tables(spark, tmp_path, name):
    assert_matches_sql(spark, name, write_tables(tmp_path, {}))
