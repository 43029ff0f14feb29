"""Tests that compare each built-in query with its reference SQL."""

import pytest

from skytrace.plans.directory import find_queries
from tests.comparison import assert_matches_sql

QUERIES = find_queries()
WITH_SQL = [name for name, query in QUERIES.items() if query.sql]
MAIN_QUERY_NAMES = [
    name for name, query in QUERIES.items() if ".stages." not in query.run.__module__
]
ORDERED_QUERY_NAMES = [
    "aircraft_turnarounds",
    "circling_sessions",
    "despike_tracks",
    "geofence_visits",
    "low_altitude_segments",
    "origin_destination_flows",
    "peak_concurrent_sessions",
    "position_jumps",
    "resample_tracks",
    "session_distance",
    "session_integrity_audit",
    "state_vectors",
    "stitch_flights",
    "stream_emergency_alerts",
    "stream_position_velocity",
    "takeoffs_and_landings",
]
# Queries that iterate, fit a model or write a table, where empty input takes a separate code path.
EAGER_QUERY_NAMES = [
    *(name for name, query in QUERIES.items() if not query.sql),
    "airspace_cell_rank",
    "bootstrap_warehouse",
    "despike_tracks",
    "encounter_groups",
    "flight_paths",
    "merge_feed_into_sessions",
    "operator_utilisation",
    "stream_drop_redeliveries",
]


def assert_query_matches_sql(spark, name: str, data_dir: str) -> None:
    assert_matches_sql(QUERIES[name].run(spark, data_dir), QUERIES[name].sql, data_dir)


@pytest.mark.parametrize("name", WITH_SQL)
def test_matches_sql_on_edge_case_data(spark, awkward_dir, name):
    assert_query_matches_sql(spark, name, awkward_dir)


@pytest.mark.parametrize(
    "name", [name for name in MAIN_QUERY_NAMES if name in WITH_SQL]
)
def test_matches_sql_on_sample_data(spark, medium_dir, name):
    assert_query_matches_sql(spark, name, medium_dir)


@pytest.mark.usefixtures("small_series_are_hot")
@pytest.mark.parametrize("name", ORDERED_QUERY_NAMES)
def test_matches_sql_when_skewed_series_are_split(spark, awkward_dir, name):
    assert_query_matches_sql(spark, name, awkward_dir)


@pytest.mark.parametrize("name", EAGER_QUERY_NAMES)
def test_runs_on_empty_tables(spark, empty_dir, name):
    if QUERIES[name].sql:
        assert_query_matches_sql(spark, name, empty_dir)
    else:
        assert QUERIES[name].run(spark, empty_dir).count() == 0
