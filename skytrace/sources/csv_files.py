"""Read CSV files as numbered records, for loads that must validate each record's raw text.

Spark's CSV reader repairs or hides errors that such a load must reject (stray quotes, an empty
extra field), and reads a file with quoted line breaks in a single task. This module reads lines
from each input split and reassembles them into records by counting quotes.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skytrace.operators.csv_records import is_well_quoted
from skytrace.operators.timeline import Timeline, running_sum, upcoming
from skytrace.scratch import materialize


def read_csv_records(spark: SparkSession, pattern: str) -> DataFrame:
    """Return ``file_name`` (the path), 1-based ``record_no`` and ``csv_text`` (no line ending).

    ``runaway_header`` flags a header whose unbalanced quote would extend it into later lines.
    """
    lines_df = materialize(
        spark.read.text(pattern, lineSep="\n").select(
            F.col("_metadata.file_path").alias("file_name"),
            F.col("_metadata.file_block_start").alias("split"),
            F.monotonically_increasing_id().alias("line_id"),
            F.col("value").alias("line"),
            F.regexp_count("value", F.lit('"')).alias("quotes"),
        )
    )
    is_record_start = (F.col("quotes_so_far") - F.col("quotes")) % 2 == 0
    is_record_end = F.col("quotes_so_far") % 2 == 0
    numbered_lines = (
        Timeline.of(lines_df, ["file_name"], ["split", "line_id"], F.col("split"))
        .annotate(quotes_so_far=running_sum(F.col("quotes")))
        .annotate(
            record_no=running_sum(is_record_start.cast("long")),
            ends=upcoming(F.when(is_record_end, True)),
        )
    )
    # An unterminated quote would collect the rest of the file into one record. Keep only that
    # record's first line, which is malformed on its own and enough to get the file rejected.
    record_lines_df = numbered_lines.rows.filter(is_record_start | F.col("ends"))
    sorted_lines = F.sort_array(F.collect_list(F.struct("split", "line_id", "line")))[
        "line"
    ]
    csv_text = F.regexp_replace(F.array_join(sorted_lines, "\n"), r"\r\z", "")
    is_runaway_header = (
        (F.col("record_no") == 1)
        & F.bool_or(~is_record_end)
        & ~is_well_quoted(csv_text)
    )
    return record_lines_df.groupBy("file_name", "record_no").agg(
        csv_text.alias("csv_text"), is_runaway_header.alias("runaway_header")
    )


def with_export_date(df: DataFrame) -> DataFrame:
    """Adds ``exported_on`` from file names like ``registry-20201207-0000.csv``."""
    date_str = F.regexp_extract("file_name", r"(\d{8})[^/]*\z", 1)
    return df.withColumn("exported_on", F.try_to_date(date_str, "yyyyMMdd"))
