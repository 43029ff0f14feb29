"""Tests for loading CSV and Avro files. The malformed files are synthetic."""

import datetime
from pathlib import Path

import pytest

from skytrace import schemas
from skytrace.jobs import loads
from skytrace.operators.csv_records import REGISTRY_CSV, TYPES_CSV
from skytrace.sources import layouts
from skytrace.sources.archives import AVRO_FORMAT
from skytrace.sources.csv_files import read_csv_records, with_export_date
from skytrace.sources.feed import read_capture
from skytrace.sources.tables import Table
from tests.builders import DAY, make_flat_df, make_flat_row, frame
from tests.comparison import to_sorted_rows


def write_files(directory: Path, **files: str) -> str:
    for name, text in files.items():
        (directory / f"{name}.csv").write_bytes(text.encode())
    return f"{directory}/*.csv"


def write_archive(spark, path: Path, schema, rows) -> None:
    frame(spark, schema, rows).coalesce(1).write.format(AVRO_FORMAT).save(str(path))


def collect_errors_by_file(rejected_df) -> dict:
    return {
        Path(row.file_name).stem: (row.record_no, row.fault)
        for row in rejected_df.collect()
    }


def test_registry_load_accepts_short_records_and_quoted_line_breaks(
    spark, tmp_path, caplog
):
    pattern = write_files(
        tmp_path,
        sound='header\r\na1,"two\r\nlines","say ""hi""",back\\\r\n\r\na2,,""',
        wide="header\na3\n" + "," * 27,
        unclosed='header\na4\na5,"never closed\na6\na7\n',
    )
    table = Table.scratch(spark, layouts.REGISTRY)
    rejected_df = loads.load_csv_files(pattern, REGISTRY_CSV, table)
    assert to_sorted_rows(table.read().select(*schemas.REGISTRY.names[:5])) == [
        ("a1", "two\r\nlines", 'say "hi"', "back\\", None),
        ("a2", None, "", None, None),
    ]
    assert collect_errors_by_file(rejected_df) == {
        "wide": (3, "field count"),
        "unclosed": (3, "quoting"),
    }
    assert f"files refused: 2, listed in {table.reports}/files_refused" in caplog.text


def test_report_lists_every_rejected_file(spark, tmp_path):
    bad_files = {f"bad{i}": "header\ntoo,short\n" for i in range(25)}
    table = Table.scratch(spark, layouts.AIRCRAFT_TYPES)
    loads.load_csv_files(write_files(tmp_path, **bad_files), TYPES_CSV, table)
    report_df = spark.read.parquet(f"{table.reports}/files_refused")
    assert collect_errors_by_file(report_df) == dict.fromkeys(
        bad_files, (2, "field count")
    )


def test_rejects_file_with_unclosed_quote_in_header(spark, tmp_path):
    pattern = write_files(
        tmp_path,
        unclosed='icao24,"name\na1\na2\na3\n',
        reclosed='icao24,"name\na4\na5,"two\nlines"\n',
        wrapped='icao24,"long\nname"\na6\n',
    )
    table = Table.scratch(spark, layouts.REGISTRY)
    rejected_df = loads.load_csv_files(pattern, REGISTRY_CSV, table)
    assert collect_errors_by_file(rejected_df) == {
        "unclosed": (1, "quoting"),
        "reclosed": (1, "quoting"),
    }
    assert to_sorted_rows(table.read().select("icao24")) == [("a6",)]


def test_aircraft_type_records_require_eight_fields_on_one_line(spark, tmp_path):
    pattern = write_files(
        tmp_path,
        sound='header\n a ,"b,c",,,,,,L\n',
        short="header\na,b\n",
        broken='header\n"a\nb",,,,,,,\n',
        stray='header\n"a"b,,,,,,,\n',
    )
    table = Table.scratch(spark, layouts.AIRCRAFT_TYPES)
    rejected_df = loads.load_csv_files(pattern, TYPES_CSV, table)
    assert to_sorted_rows(table.read().drop("file_name")) == [
        (" a ", "b,c", *[None] * 5, "L")
    ]
    assert collect_errors_by_file(rejected_df) == {
        "short": (2, "field count"),
        "broken": (2, "line break"),
        "stray": (2, "quoting"),
    }


@pytest.mark.usefixtures("small_series_are_hot")
def test_reassembles_multiline_records_across_file_splits(spark, tmp_path):
    records = [f'{i},"' + "line\n" * (i % 7) + '"' for i in range(300)]
    pattern = write_files(tmp_path, **{"registry-20201207-0000": "\n".join(records)})
    spark.conf.set("spark.sql.files.maxPartitionBytes", "200")
    try:
        rows = (
            with_export_date(read_csv_records(spark, pattern))
            .orderBy("record_no")
            .collect()
        )
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert [(row.record_no, row.csv_text) for row in rows] == list(
        enumerate(records, 1)
    )
    assert {row.exported_on for row in rows} == {datetime.date(2020, 12, 7)}


def test_text_archive_backfill_is_all_or_nothing_per_file(spark, tmp_path):
    valid_row = dict(
        hex=" a1", alt=" +5 ", lat="1e1", dmg="2020-12-02", tmg="01:02:03.4"
    )
    write_archive(
        spark, tmp_path / "sound", schemas.TEXT_ARCHIVE, [valid_row, valid_row]
    )
    write_archive(
        spark,
        tmp_path / "damaged",
        schemas.TEXT_ARCHIVE,
        [valid_row, dict(alt="ground")],
    )
    table = Table.scratch(spark, layouts.FLAT)
    table.append(make_flat_df(spark, [make_flat_row()]))

    (rejection,) = loads.backfill_files(f"{tmp_path}/*/*.avro", table).collect()
    assert "/damaged/" in rejection.file_name
    assert (rejection.column_name, rejection.value) == ("alt", "ground")
    assert to_sorted_rows(table.read().select("hex", "alt", "lat", "dmg", "tmg")) == [
        *[(" a1", 5, 10.0, DAY, "01:02:03.400000")] * 2,
        ("A00001", None, None, DAY, "12:00:00.000000"),
    ]


def test_typed_archives_round_half_away_from_zero(spark, tmp_path):
    valid_row = dict(
        sid=7, alt=2.5, vr=-0.5, gs=0.49999999999999994, gnd=True, tmg=86_399_999_999
    )
    write_archive(spark, tmp_path / "sound", schemas.TYPED_ARCHIVE, [valid_row])
    for column, invalid_value in dict(
        alt=float("nan"), vr=2.0**63, tml=86_400_000_000
    ).items():
        write_archive(
            spark,
            tmp_path / column,
            schemas.TYPED_ARCHIVE,
            [valid_row, {column: invalid_value}],
        )
    table = Table.scratch(spark, layouts.FLAT)

    rejected_df = loads.backfill_files(f"{tmp_path}/*/*.avro", table)
    assert to_sorted_rows(rejected_df.select("column_name")) == [
        ("alt",),
        ("tml",),
        ("vr",),
    ]
    assert to_sorted_rows(table.read().select(*valid_row)) == [
        ("7", 3, -1, 0, 1, "23:59:59.999999")
    ]


def test_read_capture_splits_on_crlf_cr_and_lf(spark, tmp_path):
    (tmp_path / "capture.txt").write_bytes(b"a\r\nb\rc\n\xff")
    lines = sorted(row.payload for row in read_capture(spark, str(tmp_path)).collect())
    assert lines == [b"a", b"b", b"c", b"\xff"]
