"""Tests for despiking and path simplification, which process long sessions in chunks."""

import math
from itertools import groupby
from random import Random

import pytest

from skytrace.operators.despike import despike
from skytrace.operators.simplify import simplify_paths
from skytrace.plans.flights import DESPIKE_TRACKS_SQL
from skytrace.plans.maps import UNSIMPLIFIED_PATHS_SQL
from skytrace.sources.dataset import read_table
from tests.builders import make_flat_df, make_flat_row, write_dataset
from tests.comparison import assert_matches_sql, fetch_sql_rows, to_sorted_rows


def test_spike_is_rejected_and_not_used_as_reference_fix(spark):
    rows = [
        make_flat_row(s, lat=lat, lng=0.0)
        for s, lat in enumerate([0.0, 5.0, 5.0, 0.01])
    ]
    flagged_rows = (
        despike(make_flat_df(spark, [*rows, rows[1]])).orderBy("seq").collect()
    )
    assert [row.kept for row in flagged_rows] == [True, False, False, False, True]


@pytest.mark.usefixtures("small_series_are_hot")
def test_despike_matches_sql_across_chunk_boundaries(spark, tmp_path):
    spike_indices = {4, 9, 10, 11, 12, 13, 14, 15, 29}
    rows = [
        make_flat_row(s * 40, lat=s * 0.01 + 20 * (s in spike_indices), lng=0.0)
        for s in range(40)
    ]
    rows += [make_flat_row(s, lat=0.0, lng=0.0, sessionid="quiet") for s in range(12)]
    data_dir = write_dataset(tmp_path, transponder=rows + rows[::7])
    flagged_df = despike(read_table(spark, data_dir, "transponder"), chunk_fixes=5)
    assert_matches_sql(flagged_df, DESPIKE_TRACKS_SQL, data_dir)


def test_despike_carries_last_valid_fix_across_blocks(spark):
    expected_flags = [
        second % 3 != 1 and not 250 < second < 530 for second in range(900)
    ]
    rows = [
        make_flat_row(s, lat=0.0 if is_valid else 50.0, lng=0.0)
        for s, is_valid in enumerate(expected_flags)
    ]
    assert [
        row.kept for row in despike(make_flat_df(spark, rows)).orderBy("seq").collect()
    ] == expected_flags


def distance_to_segment(point: complex, start: complex, end: complex) -> float:
    projection = ((point - start) / (end - start)).real if end != start else 0
    return abs(point - start - min(max(projection, 0), 1) * (end - start))


def douglas_peucker(points: list[complex], first: int, last: int) -> set[int]:
    interior_indices = range(first + 1, last)
    distances = {
        i: distance_to_segment(points[i], points[first], points[last])
        for i in interior_indices
    }
    max_distance = max(distances.values(), default=0)
    if max_distance <= 0.001 + 1e-12:
        return {first, last}
    pivot = next(i for i in interior_indices if distances[i] >= max_distance - 1e-12)
    return douglas_peucker(points, first, pivot) | douglas_peucker(points, pivot, last)


def simplify_paths_recursively(data_dir: str) -> list[tuple]:
    vertices = []
    for address, session_id, positions in fetch_sql_rows(
        data_dir, UNSIMPLIFIED_PATHS_SQL
    ):
        points = [complex(*position) for position, _ in groupby(positions)]
        indices = douglas_peucker(points, 0, len(points) - 1)
        vertices += [
            (address, session_id, i + 1, points[i].imag, points[i].real)
            for i in indices
        ]
    return sorted(vertices)


@pytest.mark.parametrize("dataset", ["awkward_dir", "medium_dir"])
def test_simplification_matches_recursive_douglas_peucker(spark, request, dataset):
    data_dir = request.getfixturevalue(dataset)
    simplified_df = simplify_paths(read_table(spark, data_dir, "transponder"))
    assert sorted(to_sorted_rows(simplified_df)) == simplify_paths_recursively(data_dir)


@pytest.mark.usefixtures("small_series_are_hot")
def test_distributed_span_splitting_matches_recursive_douglas_peucker(spark, tmp_path):
    rng = Random(6)
    shapes = {
        "wavy": [
            (n * 0.001, 0.01 * math.sin(n / 9) + rng.gauss(0, 0.0005))
            for n in range(90)
        ],
        "straight": [(n * 0.001, n * 0.002) for n in range(60)],
        "closed": [
            (math.cos(n % 60 / 9.55), math.sin(n % 60 / 9.55)) for n in range(61)
        ],
        "tied": [(0.0, 0.0), *((n * 0.01, 0.5) for n in range(1, 40)), (0.4, 0.0)],
        "single": [(1.0, 1.0)],
    }
    rows = [
        make_flat_row(n * 30, sessionid=name, lng=lng, lat=lat)
        for name, points in shapes.items()
        for n, (lng, lat) in enumerate(points)
    ]
    data_dir = write_dataset(tmp_path, transponder=rows)
    simplified_df = simplify_paths(
        read_table(spark, data_dir, "transponder"), span_vertices=25
    )
    assert sorted(to_sorted_rows(simplified_df)) == simplify_paths_recursively(data_dir)
