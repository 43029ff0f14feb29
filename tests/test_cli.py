"""End-to-end CLI tests, from raw input files to flight path output."""

import pyarrow.parquet as pq

from skytrace import schemas
from skytrace.cli import main
from skytrace.sources.archives import AVRO_FORMAT
from tests.builders import make_arrow_table, make_delivery, frame, make_wire_line


def test_lists_query_descriptions_and_runs_query_by_name(spark, small_dir, capsys):
    main(["list"])
    assert "One day's most densely tracked paths" in capsys.readouterr().out
    main(["query", "hourly_traffic", "--data", small_dir])
    assert "new_aircraft" in capsys.readouterr().out


def test_pipeline_end_to_end(spark, tmp_path):
    def run_cli(command: str) -> None:
        main([arg.replace("@", f"{tmp_path}/") for arg in command.split()])

    (tmp_path / "types.csv").write_text("header\n,,T1,,,,,M\n")
    (tmp_path / "registry.csv").write_text("header\na00001,,,,,,,,,Old Air\n")
    (tmp_path / "export-20201207.csv").write_text("header\nA00001,,,,,,,,,New Air\n")
    (tmp_path / "capture.txt").write_text(make_wire_line(9000, lat=7, lng=7))
    archive_row = dict(
        sessionid="archived", hex="A00001", dmg="2020-12-02", lat="5", lng="5"
    )
    archive_df = frame(spark, schemas.TEXT_ARCHIVE, [archive_row])
    archive_df.write.format(AVRO_FORMAT).save(str(tmp_path / "archives"))
    (tmp_path / "feed").mkdir()
    feed_rows = [
        make_delivery(n, n * 50, delay, sq=7700, alt=0, lat=0, lng=n)
        for n, delay in enumerate([1, 900, 1])
    ]
    pq.write_table(
        make_arrow_table(schemas.FEED, feed_rows), tmp_path / "feed" / "0.parquet"
    )

    run_cli(
        "bootstrap --namespace from_cli --root @house --type-files @types.csv "
        "--registry-files @registry.csv --archives @archives --feed @feed --checkpoint @c1 --finish"
    )
    assert spark.table("from_cli.transponder").count() == 3
    run_cli("stream late --feed @feed --table @late --checkpoint @c2 --finish")
    run_cli(
        "alerts --feed @feed --registry @house/registry --table @alerts --checkpoint @c3 --finish"
    )
    run_cli("merge-late --late @late --table @house/transponder")
    run_cli("replay flat --capture @capture.txt --table from_cli.transponder")
    run_cli("recluster --table from_cli.transponder --day 2020-12-02")
    run_cli("update-registry --files @export-*.csv --table @house/registry")
    run_cli("compact --table @house/transponder --target @compacted")
    run_cli(
        "paths --table @compacted --registry @house/registry --day 2020-12-02 --output @paths"
    )
    run_cli("segments --table @compacted --day 2020-12-02 --output @segments")

    assert spark.read.parquet(str(tmp_path / "segments")).count() == 2
    (alert,) = spark.read.parquet(str(tmp_path / "alerts")).collect()
    assert alert.operator == "Old Air"
    flight_paths = (
        spark.read.parquet(str(tmp_path / "paths")).orderBy("sessionid").collect()
    )
    assert [
        (path.sessionid, path.operator, path.path_length) for path in flight_paths
    ] == [
        ("A00001 2020-12-02 12:00:00.000000", "New Air", 3),
        ("A00001 2020-12-02 14:30:00.000000", "New Air", 1),
        ("archived", "New Air", 1),
    ]

    pq.write_table(
        make_arrow_table(schemas.FEED, [make_delivery(9, 86_400)]),
        tmp_path / "feed/1.parquet",
    )
    run_cli(
        "stream flat --feed @feed --table @house/transponder --checkpoint @c1 --finish"
    )
    run_cli("backfill --archives @archives --table @house/transponder")
    table_path = str(tmp_path / "house" / "transponder")
    assert (
        spark.table("from_cli.transponder").count()
        == spark.read.parquet(table_path).count()
        == 7
    )

    run_cli(
        "archive --root @house --namespace again --table again.transponder "
        "--archive-folder @old --before 2020-12-03"
    )
    assert (
        spark.table("again.transponder").count()
        == spark.read.parquet(table_path).count()
        == 1
    )
