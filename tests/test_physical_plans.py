"""Tests for physical plan properties that affect performance on large inputs."""

import re

import pytest
from pyspark.sql import DataFrame

from skytrace.operators import history, messages, paths, sessions
from skytrace.operators.rows import broadcast_if_small
from skytrace.plans.directory import find_queries
from skytrace.plans.warehouse import copy_to_scratch_table
from skytrace.sources import layouts
from skytrace.sources.dataset import read_table
from tests.builders import DAY

QUERIES = find_queries()
# HotSpot never JIT-compiles methods above this bytecode size, so they run interpreted.
HUGE_METHOD_BYTES = 8000
MAX_SHUFFLES = {
    "parse_messages": 0,
    "unnest_sessions": 0,
    "circling_sessions": 1,
    "despike_tracks": 1,
    "geofence_visits": 1,
    "low_altitude_segments": 1,
    "message_field_profile": 1,
    "position_jumps": 1,
    "resample_tracks": 1,
    "session_distance": 1,
    "state_vectors": 1,
    "takeoffs_and_landings": 1,
    "emergency_episodes": 2,
    "flight_phases": 2,
    "reconcile_flat_nested": 2,
    "close_approaches": 6,
}


def capture_plan(df: DataFrame, capsys, mode: str = "simple") -> str:
    df.explain(mode)
    return capsys.readouterr().out


@pytest.mark.parametrize("name", MAX_SHUFFLES)
def test_plan_limits_shuffles_and_avoids_python_udfs_and_cross_joins(
    spark, small_dir, capsys, name
):
    plan = capture_plan(QUERIES[name].run(spark, small_dir), capsys)
    assert len(re.findall(r"\bExchange ", plan)) <= MAX_SHUFFLES[name]
    assert not re.search("Python|CartesianProduct|NestedLoop|SinglePartition", plan)


def test_daily_map_prunes_partitions_and_columns(spark, small_dir, capsys):
    table = copy_to_scratch_table(
        read_table(spark, small_dir, "transponder"), layouts.FLAT
    )
    plan = capture_plan(
        paths.low_altitude_segments(table.read(), DAY), capsys, "formatted"
    )
    assert re.search(rf"PartitionFilters: .*dmg#\d+ = {DAY}", plan)
    assert re.search(r"PushedFilters: .*LessThan\(alt,6500\)", plan)
    assert (
        "struct<sessionid:string,tmg:string,alt:bigint,lat:double,lng:double>" in plan
    )


def test_broadcast_hint_is_applied_only_within_size_limit(spark, small_dir, capsys):
    registry_df = read_table(spark, small_dir, "aircraft_database")
    assert "strategy=broadcast" in capture_plan(
        broadcast_if_small(registry_df), capsys, "extended"
    )
    assert broadcast_if_small(registry_df, max_bytes=1000) is registry_df


def test_payload_regex_and_split_are_evaluated_once(spark, small_dir, capsys):
    plan = capture_plan(QUERIES["drop_late"].run(spark, small_dir), capsys)
    assert plan.count("regexp_extract") == plan.count("split(") == 1


def test_parser_codegen_stays_below_jit_method_size_limit(spark, small_dir, capsys):
    feed_df = read_table(spark, small_dir, "feed_messages")
    for df in (
        sessions.to_flat_messages(messages.parse_messages(feed_df)),
        messages.get_rejected_payloads(feed_df),
        history.sound_records(read_table(spark, small_dir, "historic")),
        history.sound_records(read_table(spark, small_dir, "historic_typed")),
    ):
        method_sizes = re.findall(
            r"maxMethodCodeSize:(\d+)", capture_plan(df, capsys, "codegen")
        )
        assert method_sizes and max(map(int, method_sizes)) < HUGE_METHOD_BYTES
