"""Check that approximate queries match exact results within their stated error bounds."""

from bisect import bisect_left, bisect_right
from random import Random

import pytest
from pyspark.sql import functions as F

from skytrace.operators import routes as route_search
from skytrace.operators.receivers import find_heavy_hitters
from skytrace.operators.traffic import build_daily_sketches, estimate_distinct_aircraft
from skytrace.plans import quality, traffic
from tests.builders import make_flat_df, make_flat_row
from tests.comparison import fetch_sql_rows


@pytest.fixture(params=["awkward_dir", "large_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


def test_distinct_aircraft_estimates_are_within_tolerance(spark, data_dir):
    aircraft_days = fetch_sql_rows(data_dir, traffic.AIRCRAFT_DAYS_SQL)
    estimates = traffic.approx_distinct_aircraft(spark, data_dir).collect()
    assert sorted(row.dmg for row in estimates) == sorted(
        {day for day, _ in aircraft_days}
    )
    for window_end, *counts in estimates:
        for window_days, estimate in zip((1, 7, 10_000), counts):
            exact = len(
                {
                    address
                    for day, address in aircraft_days
                    if 0 <= (window_end - day).days < window_days
                }
            )
            assert estimate == pytest.approx(exact, rel=0.03, abs=1)


def test_sketches_stay_small_and_accurate_for_a_million_aircraft(spark):
    day_expr = "date_from_unix_date(int(id % 2)) AS dmg"
    flat_df = spark.range(1_000_000).selectExpr("hex(id) AS hex", day_expr)
    sketches_df = build_daily_sketches(flat_df)
    assert sketches_df.agg(F.max(F.length("sketch"))).first()[0] < 20_000
    total = (
        estimate_distinct_aircraft(sketches_df).agg(F.max("total_aircraft")).first()[0]
    )
    assert total == pytest.approx(1_000_000, rel=0.03)


def test_logging_delay_percentiles_are_within_rank_tolerance(spark, data_dir):
    groups = fetch_sql_rows(data_dir, quality.SORTED_DELAYS_SQL)
    estimates = {
        row[:2]: row[2:]
        for row in quality.approx_logging_delay(spark, data_dir).collect()
    }
    assert len(estimates) == len(groups)
    for key, delays in groups:
        count, *percentiles = estimates[key]
        assert count == len(delays)
        for quantile, value in zip((0.5, 0.95, 0.99), percentiles):
            min_rank = bisect_left(delays, value) + 1
            max_rank = bisect_right(delays, value)
            tolerance = 0.002 * count + 1
            assert (
                min_rank <= max_rank
                and min_rank - tolerance <= quantile * count <= max_rank + tolerance
            )


def test_heavy_hitter_estimates_are_within_tolerance(spark, data_dir):
    exact_counts = fetch_sql_rows(data_dir, quality.TALKER_COUNTS_SQL)
    estimates = {
        row[:2]: row[2:]
        for row in quality.approx_heavy_talkers(spark, data_dir).collect()
    }
    for key, count, total in exact_counts:
        if key in estimates:
            assert count >= 0.015 * total
            assert estimates[key] == (pytest.approx(count, abs=0.0025 * total), total)
        else:
            assert count < 0.02 * total


def test_finds_heavy_hitter_when_cardinality_exceeds_sketch_capacity(spark):
    address_expr = "if(id % 1000 < 20, 'LOUD', if(id % 1000 < 34, 'QUIET', hex(id)))"
    flat_df = spark.range(500_000).selectExpr("'1' AS sid", f"{address_expr} AS hex")
    (heavy_hitter,) = find_heavy_hitters(flat_df).collect()
    assert (heavy_hitter.hex, heavy_hitter.messages) == (
        "LOUD",
        pytest.approx(10_000, abs=1250),
    )


def test_similar_routes_finds_near_best_matches_with_high_recall(spark, data_dir):
    route_cells = fetch_sql_rows(data_dir, traffic.ROUTE_CELLS_SQL)
    routes = {session: set(route) for session, route in route_cells}
    rows = traffic.approx_similar_routes(spark, data_dir).collect()
    matches = {row[:2]: (row[2:4], row.similarity) for row in rows}
    assert rows and len(matches) == len(rows) and matches.keys() <= routes.keys()
    is_near_best = []
    for session, route in routes.items():
        similarities = {
            other_session: len(route & other_route) / len(route | other_route)
            for other_session, other_route in routes.items()
            if other_session[0] != session[0] and not route.isdisjoint(other_route)
        }
        best_similarity = max(similarities.values(), default=0)
        match, similarity = matches.get(session, (None, 0))
        assert match is None or similarity == similarities[match] >= 0.6
        if best_similarity >= 0.6:
            is_near_best.append(similarity >= best_similarity - 0.1)
    assert sum(is_near_best) >= 0.99 * len(is_near_best)


def test_lsh_bounds_candidates_and_preserves_recall_for_overlapping_routes(spark):
    rng = Random(4)
    routes = {
        (f"{n % 300:06X}", str(n)): set(rng.sample(range(22), 12)) for n in range(1200)
    }
    rows = [
        make_flat_row(
            cell, hex=address, sessionid=session_id, lat=0.05, lng=cell / 10 + 0.05
        )
        for (address, session_id), cells in routes.items()
        for cell in cells
    ]
    flat_df = make_flat_df(spark, rows)
    distinct_routes_df = route_search.deduplicate_routes(
        route_search.build_session_routes(flat_df)
    )
    assert route_search.find_lsh_candidates(
        distinct_routes_df
    ).count() <= 2 * route_search.BANDS * len(routes)

    approx_best = {
        row[:2]: row.similarity
        for row in route_search.find_similar_routes(flat_df).collect()
    }
    exact_best = {
        session: max(
            len(route & r) / len(route | r)
            for s, r in routes.items()
            if s[0] != session[0]
        )
        for session, route in routes.items()
    }
    assert min(exact_best.values()) >= 0.6
    assert sum(
        approx_best.get(session, 0) >= exact_best[session] - 0.1
        for session in exact_best
    ) >= 0.9 * len(exact_best)
