"""WARC archive tests: round trips, file format and random access. The pages are synthetic."""

import base64
import datetime
import hashlib
import struct
from collections import Counter
from pathlib import Path
from random import Random

import pytest
import zstandard
from pyspark.errors import PythonException

from skytrace.llm import queries
from skytrace.llm.warc import Archive, ArchiveOptions
from tests.llm.samples import random_prose, table, with_clashing_columns, write_corpus

SMALL_FRAMES = ArchiveOptions(frame_bytes=4000, bundle_records=40)


def digest(html: str | None) -> str:
    return base64.b32encode(hashlib.sha1((html or "").encode()).digest()).decode()


@pytest.fixture(scope="module")
def pages() -> list[tuple]:
    rng = Random(8)
    rows = [
        (n, f"https://example.org/{n}", f"<p>{random_prose(rng)}") for n in range(100)
    ]
    return rows + [(n + 100, url, rows[n % 3][2]) for n, url, _ in rows[:50]]


@pytest.fixture
def archive(spark, pages, tmp_path) -> Archive:
    warc_date = datetime.datetime(2024, 5, 6, 7, 8, 9, tzinfo=datetime.UTC)
    pages_df = table(spark, "pages", pages).coalesce(2)
    return Archive.write(
        pages_df, str(tmp_path / "an archive"), warc_date, SMALL_FRAMES
    )


def test_duplicate_payloads_become_revisits_of_lowest_page_id(spark, tmp_path):
    rows = [(5, "u", "é"), (2, "v", "é"), (9, None, "é")]
    rows += [(7, "w", None), (8, "x", ""), (1, "y", "e")]
    records_df = queries.archived_pages(spark, write_corpus(tmp_path, pages=rows))
    assert sorted(records_df.collect()) == [
        (1, 1, digest("e"), "response", None),
        (2, 2, digest("é"), "response", None),
        (5, 2, digest("é"), "revisit", 2),
        (7, 0, digest(""), "response", None),
        (8, 0, digest(""), "revisit", 7),
        (9, 2, digest("é"), "revisit", 2),
    ]


def test_edge_case_pages_round_trip(spark, tmp_path):
    warc_like = "\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n\x00"
    rows = [
        (1, "a", warc_like),
        (1, "a", warc_like),
        (1, "b", warc_like),
        (None, None, warc_like),
    ]
    rows += [(2, "", "long " * 500_000), (3, "ü", "tiny"), (4, "ü", "tiny")]
    pages_df = with_clashing_columns(
        table(spark, "pages", [*rows, (5, "a b\r\nX: y", None)])
    )
    archive = Archive.write(
        pages_df, str(tmp_path), options=ArchiveOptions(min_revisit_bytes=5)
    )
    assert Counter(archive.pages().collect()) == Counter(
        [*rows, (5, "a%20b%0D%0AX:%20y", "")]
    )
    assert archive.records().filter("record_type = 'revisit'").count() == 2
    with pytest.raises(FileExistsError):
        Archive.write(pages_df, str(tmp_path))


def test_bundles_are_valid_zstandard_with_a_seek_table(archive, pages):
    bundle_paths = sorted(Path(archive.folder, "bundles").iterdir())
    assert len(bundle_paths) > 2 and all(
        path.name.endswith(".warc.zst") for path in bundle_paths
    )
    frames_by_bundle = {}
    for path in bundle_paths:
        data = path.read_bytes()
        num_frames, _, magic = struct.unpack("<IBI", data[-9:])
        assert magic == 0x8F92EAB1
        offset, frames = 0, []
        for compressed_size, decompressed_size in struct.iter_unpack(
            "<II", data[-9 - 8 * num_frames : -9]
        ):
            frames.append(zstandard.decompress(data[offset : offset + compressed_size]))
            assert len(frames[-1]) == decompressed_size
            offset += compressed_size
        with zstandard.open(path) as stream:
            assert stream.read() == b"".join(frames)
        frames_by_bundle[path.name] = frames

    index = archive.index().collect()
    assert len({row.record_id for row in index}) == len(pages) and any(
        row.offset for row in index
    )
    for row in index:
        record = frames_by_bundle[row.bundle][row.frame][row.offset :][
            : row.length
        ].decode()
        assert record.startswith("WARC/1.1\r\n") and record.endswith("\r\n\r\n")
        assert (
            f"WARC-Record-ID: <{row.record_id}>\r\nWARC-Date: 2024-05-06T07:08:09Z\r\n"
            in record
        )


def test_lookup_reads_only_target_frame_and_full_scan_detects_corruption(
    archive, pages
):
    for path in Path(archive.folder, "bundles").iterdir():
        data = bytearray(path.read_bytes())
        data[40] ^= 0xFF  # Intentionally corrupt the first frame.
        path.write_bytes(data)
    lookup_df = archive.index().filter("frame = 2 AND page_id < 100")
    records = archive.records(lookup_df).collect()
    assert records and all(
        row.payload.decode() == pages[row.page_id][2] for row in records
    )
    with pytest.raises(PythonException, match="ZstdError"):
        archive.records().collect()
