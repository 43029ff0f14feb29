"""Tests for close approaches, callsign conflicts and connected components."""

from random import Random

from skytrace.functions.geo import KM_PER_DEGREE
from skytrace.operators import encounters
from skytrace.operators.components import connected_components
from skytrace.plans import traffic
from tests.builders import make_flat_df, make_flat_row, write_dataset
from tests.comparison import assert_matches_sql, to_sorted_rows


def test_connected_components_of_long_chain_star_and_self_loop(spark):
    chain = [(n, n + 1) for n in range(500)]
    star = [(1000, n) for n in range(1001, 1300)]
    edges_df = spark.createDataFrame(
        [*chain, *star, *star[:5], (-1, -1)], "a long, b long"
    )
    nodes_by_component = {}
    for node, component in connected_components(edges_df).collect():
        nodes_by_component.setdefault(component, []).append(node)
    assert sorted(map(sorted, nodes_by_component.values())) == [
        [-1],
        [*range(501)],
        [*range(1000, 1300)],
    ]
    assert all(component in nodes for component, nodes in nodes_by_component.items())


def test_close_approach_boundary_conditions(spark):
    base_fields = dict(lat=0.0, lng=179.999, alt=5000)
    candidates = {
        "B00001": (10, dict(alt=5999, lng=-179.999)),
        "B00002": (-10, dict(lat=1.999 / KM_PER_DEGREE)),
        "C00001": (10.001, {}),
        "C00002": (0, dict(alt=4000)),
        "C00003": (0, dict(lat=-2.001 / KM_PER_DEGREE)),
        "C00004": (0, dict(gnd=-1)),
        "a00001": (0, dict(sessionid="other")),
    }
    rows = [
        make_flat_row(s, hex=address, **base_fields | overrides)
        for address, (s, overrides) in candidates.items()
    ]
    approaches_df = encounters.close_approaches(
        make_flat_df(spark, [make_flat_row(**base_fields), *rows])
    )
    matched_df = approaches_df.filter("hex_a = 'A00001' AND sessionid_a = 's'").select(
        "hex_b"
    )
    assert to_sorted_rows(matched_df) == [("B00001",), ("B00002",)]


def test_close_approaches_match_sql_at_cell_boundaries_and_pole(spark, tmp_path):
    rng = Random(7)
    rows = [
        make_flat_row(
            rng.uniform(0, 200), hex=f"{n:06X}", alt=rng.randrange(3000), **position
        )
        for n in range(700)
        for position in (
            dict(lat=rng.uniform(40, 40.3), lng=rng.uniform(-0.2, 0.2)),
            dict(lat=rng.uniform(89.8, 90), lng=rng.uniform(-180, 180)),
        )
    ]
    data_dir = write_dataset(tmp_path, transponder=rows)
    approaches_df = traffic.close_approaches(spark, data_dir)
    assert approaches_df.count() > 100
    assert_matches_sql(approaches_df, traffic.CLOSE_APPROACHES_SQL, data_dir)


def test_close_approaches_match_sql_when_skewed_cell_is_chunked(spark, tmp_path):
    rng = Random(3)
    rows = [
        make_flat_row(
            rng.uniform(0, 39), hex=address, alt=rng.randrange(3000), **position
        )
        for address in ("A00001", "B00002")
        for _ in range(5 * encounters.MAX_FIXES_PER_CHUNK)
        for position in [dict(lat=rng.uniform(40, 40.05), lng=rng.uniform(0, 0.05))]
    ]
    data_dir = write_dataset(tmp_path, transponder=rows)
    approaches_df = traffic.close_approaches(spark, data_dir)
    assert_matches_sql(approaches_df, traffic.CLOSE_APPROACHES_SQL, data_dir)


def test_callsign_conflicts_match_sql_for_zero_length_to_year_long_intervals(
    spark, tmp_path
):
    rng, rows = Random(8), []
    for n in range(300):
        start_s = rng.randrange(600)
        duration_s = rng.choice([0, 0, 0.001, 1, 7, 90, 3e7])
        session_fields = dict(hex=f"{n % 40:06X}", sessionid=str(n), cs="SAME")
        rows += [
            make_flat_row(start_s, **session_fields),
            make_flat_row(start_s + duration_s, **session_fields),
        ]
    data_dir = write_dataset(tmp_path, transponder=rows)
    conflicts_df = traffic.callsign_conflicts(spark, data_dir)
    assert_matches_sql(conflicts_df, traffic.CALLSIGN_CONFLICTS_SQL, data_dir)
