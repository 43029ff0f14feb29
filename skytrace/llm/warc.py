"""Archive web pages as WARC records in seekable Zstandard bundles.

An archive is a directory with ``bundles``, files that group records into independent frames, and an
``index``, a Parquet table that maps each record ID to its bundle, frame and offset in the frame.
Reading a record decompresses only that frame. Payloads are deduplicated: each is stored once, and
later pages with the same payload get a revisit record.

Tasks stream bundles directly to the directory, which must be accessible to PyArrow on every
executor. A bundle is moved to its content-derived name only once it is complete, and becomes part
of the archive only when Spark commits its index rows, so a failed task cannot corrupt the archive.
"""

import datetime
import hashlib
import itertools
import re
import uuid
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from operator import itemgetter

import pyarrow as pa
import pyarrow.fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from skytrace.llm.columns import utf8
from skytrace.llm.seekable import SeekableReader, SeekableWriter
from skytrace.llm.skew import broadcast_if_small, salt
from skytrace.llm.warc_records import RESPONSE, format_record, parse_record
from skytrace.operators.rows import shuffle_partitions
from skytrace.scratch import materialize
from skytrace.sources import files

INDEX_SCHEMA = pa.schema(
    {
        "record_id": pa.string(),
        "page_id": pa.int64(),
        "bundle": pa.string(),
        "frame": pa.int32(),
        "offset": pa.int64(),
        "length": pa.int64(),
    }
)
RECORDS_SCHEMA = pa.schema(
    {
        "record_id": pa.string(),
        "record_type": pa.string(),
        "page_id": pa.int64(),
        "url": pa.string(),
        "payload": pa.binary(),
        "payload_bytes": pa.int64(),
        "payload_digest": pa.string(),
        "refers_to": pa.int64(),
        "refers_to_record": pa.string(),
    }
)
_ROWS_PER_BATCH = 256
_FRAMES_PER_READ_GROUP = 16


@dataclass(frozen=True)
class ArchiveOptions:
    """Archive write settings. Smaller frames speed up random reads; larger ones compress better.

    A frame is flushed after the record that reaches ``frame_bytes``, so records are never split. A
    bundle rolls over after the frame that reaches ``bundle_bytes`` or ``bundle_records``. Payloads
    smaller than ``min_revisit_bytes`` are not deduplicated.
    """

    frame_bytes: int = 512 * 2**10
    bundle_bytes: int = 2**30
    bundle_records: int = 200_000
    min_revisit_bytes: int = 0
    level: int = 3


@dataclass(frozen=True)
class Archive:
    spark: SparkSession
    folder: str

    @classmethod
    def write(
        cls,
        pages: DataFrame,
        folder: str,
        captured_at: datetime.datetime | None = None,
        options: ArchiveOptions = ArchiveOptions(),
    ) -> "Archive":
        """Write one record per row of ``pages`` (``page_id``, ``url``, ``html``) to a new archive.

        Among pages with identical payloads, the first by ``page_id`` (nulls last) and then URL is
        the response. Exact duplicates of that row are also responses, with the same record ID. Null
        HTML is stored as an empty payload, and a null URL as ``about:blank``. Spaces and control
        characters in URLs are percent-encoded. Other columns are ignored, and empty input produces
        an empty archive.
        """
        spark = pages.sparkSession
        if files.list_visible_entries(spark, folder):
            raise FileExistsError(folder)
        files.make_dirs(spark, f"{folder}/bundles")
        bundles_uri = _bundle_folder_uri(spark, folder)
        captured_at_utc = (captured_at or datetime.datetime.now()).astimezone(
            datetime.UTC
        )
        date = f"{captured_at_utc:%Y-%m-%dT%H:%M:%SZ}"

        def write_bundles(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            records = (
                (row["page"]["page_id"], *format_record(**row, date=date))
                for row in _iter_rows(batches)
            )
            frames = _iter_frames(records, options.frame_bytes)
            for first_frame in frames:
                yield _write_bundle(
                    itertools.chain([first_frame], frames), bundles_uri, options
                )

        annotated_pages = _with_originals(pages, options.min_revisit_bytes)
        annotated_pages.mapInArrow(
            write_bundles, from_arrow_schema(INDEX_SCHEMA)
        ).write.parquet(f"{folder}/index")
        return cls(spark, folder)

    def index(self) -> DataFrame:
        return self.spark.read.schema(from_arrow_schema(INDEX_SCHEMA)).parquet(
            f"{self.folder}/index"
        )

    def records(self, record_ids: DataFrame | None = None) -> DataFrame:
        """Read all records, or only those whose ``record_id`` is in ``record_ids``.

        The result follows ``RECORDS_SCHEMA``. Only frames containing the requested records are
        read. A revisit has no ``payload``, but reports the size and digest of the original. A
        corrupt frame or payload fails the job.
        """
        bundles_uri = _bundle_folder_uri(self.spark, self.folder)

        def read_frames(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            file_system, path = pyarrow.fs.FileSystem.from_uri(bundles_uri)
            for name, bundle_rows in itertools.groupby(
                _iter_rows(batches), itemgetter("bundle")
            ):
                with file_system.open_input_file(f"{path}/{name}") as file:
                    reader = SeekableReader(file)
                    for frame_index, rows in itertools.groupby(
                        bundle_rows, itemgetter("frame")
                    ):
                        frame = reader.frame(frame_index)
                        raw_records = (
                            frame[row["offset"] : row["offset"] + row["length"]]
                            for row in rows
                        )
                        yield pa.RecordBatch.from_pylist(
                            list(map(parse_record, raw_records)), RECORDS_SCHEMA
                        )

        index = self.index()
        if record_ids is not None:
            index = index.join(record_ids.select("record_id"), "record_id", "left_semi")
        read_group = F.floor(F.col("frame") / _FRAMES_PER_READ_GROUP)
        return (
            index.select("bundle", "frame", "offset", "length")
            .repartition(shuffle_partitions(self.spark), "bundle", read_group)
            .sortWithinPartitions("bundle", "frame", "offset")
            .mapInArrow(read_frames, from_arrow_schema(RECORDS_SCHEMA))
        )

    def pages(self) -> DataFrame:
        """Read the archived pages, resolving each revisit to the HTML of its original response."""
        records = self.records()
        is_response = F.col("record_type") == RESPONSE
        responses = records.where(is_response).select(
            "page_id", "url", F.col("payload").cast("string").alias("html"), "record_id"
        )
        revisits = materialize(
            records.where(~is_response).select(
                "page_id", "url", F.col("refers_to_record").alias("record_id")
            )
        ).withColumn("salt", salt("page_id", "url"))
        referenced_ids = revisits.groupBy("record_id").agg(
            F.collect_set("salt").alias("salts")
        )
        originals = (
            responses.join(broadcast_if_small(materialize(referenced_ids)), "record_id")
            .dropDuplicates(["record_id"])
            .select("record_id", F.explode("salts").alias("salt"), "html")
        )
        restored = revisits.join(originals, ["record_id", "salt"]).select(
            "page_id", "url", "html"
        )
        return responses.drop("record_id").union(restored)


def _bundle_folder_uri(spark: SparkSession, folder: str) -> str:
    """Return the bundles directory URI, normalizing ``s3a`` and ``s3n`` to ``s3`` for PyArrow."""
    return re.sub("^s3[an]:", "s3:", files.to_qualified_uri(spark, f"{folder}/bundles"))


def _with_originals(pages: DataFrame, min_revisit_bytes: int) -> DataFrame:
    """Return each ``page`` with ``payload``, ``payload_key`` and, for revisits, ``original``."""
    page = F.struct(
        F.col("page_id").cast("long").alias("page_id"),
        F.make_valid_utf8("url").alias("url"),
    )
    keyed = pages.select(
        page.alias("page"),
        utf8("html").alias("payload"),
        F.unhex(F.sha2(utf8("html"), 256)).alias("payload_key"),
        salt(page).alias("salt"),
    )
    sort_key = F.struct(F.col("page.page_id").isNull().alias("unnamed"), "page")
    groups = keyed.where(F.length("payload") >= min_revisit_bytes).groupBy(
        "payload_key"
    )
    originals = groups.agg(
        F.min(sort_key)["page"].alias("original"),
        F.collect_set("salt").alias("salts"),
        F.count("*").alias("pages"),
    )
    duplicate_payloads = originals.where(F.col("pages") > 1).select(
        "payload_key", F.explode("salts").alias("salt"), "original"
    )
    joined = keyed.join(
        broadcast_if_small(materialize(duplicate_payloads)),
        ["payload_key", "salt"],
        "left",
    )
    revisit_target = F.when(F.col("original") != F.col("page"), F.col("original"))
    return joined.select(
        "page", "payload", "payload_key", revisit_target.alias("original")
    )


def _iter_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        for start in range(0, len(batch), _ROWS_PER_BATCH):
            yield from batch.slice(start, _ROWS_PER_BATCH).to_pylist()


def _iter_frames(
    records: Iterable[tuple], frame_bytes: int
) -> Iterator[tuple[bytearray, list[dict]]]:
    """Pack records into frames, yielding each frame's uncompressed content and index entries."""
    content, entries = bytearray(), []
    for page_id, record_id, record in records:
        byte_range = {"offset": len(content), "length": len(record)}
        entries.append({"record_id": record_id, "page_id": page_id} | byte_range)
        content += record
        if len(content) >= frame_bytes:
            yield content, entries
            content, entries = bytearray(), []
    if entries:
        yield content, entries


def _write_bundle(
    frames: Iterator[tuple], bundles_uri: str, options: ArchiveOptions
) -> pa.RecordBatch:
    """Write frames until the bundle is full or the input is exhausted, and return its index rows."""
    file_system, path = pyarrow.fs.FileSystem.from_uri(bundles_uri)
    temp_path = f"{path}/.{uuid.uuid4().hex}.open"
    index, hasher = [], hashlib.blake2b(digest_size=8)
    with file_system.open_output_stream(temp_path, compression=None) as stream:
        writer = SeekableWriter(stream, options.level)
        for content, entries in frames:
            frame_index = writer.add_frame(content)
            index += (entry | {"frame": frame_index} for entry in entries)
            hasher.update(" ".join(entry["record_id"] for entry in entries).encode())
            if (
                stream.tell() >= options.bundle_bytes
                or len(index) >= options.bundle_records
            ):
                break
        writer.write_seek_table()
    name = f"{TaskContext.get().partitionId():05}-{hasher.hexdigest()}.warc.zst"
    file_system.move(temp_path, f"{path}/{name}")
    return pa.RecordBatch.from_pylist(
        [entry | {"bundle": name} for entry in index], INDEX_SCHEMA
    )
