"""Load CSV lookups and Avro archives. Each file is accepted or rejected in full.

Each load takes records with a ``file_name`` column, as returned by :func:`read_csv_records` and
:func:`read_archives`, and returns one row per rejected file. These rows are also written to the
table's ``files_refused`` report.
"""

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from skytrace.jobs.reports import report
from skytrace.operators import history
from skytrace.operators.csv_records import (
    CsvFormat,
    find_malformed_files,
    parse_records,
)
from skytrace.sources.archives import read_archives
from skytrace.sources.csv_files import read_csv_records
from skytrace.sources.tables import Table


def _reject_bad_files(
    records: DataFrame, bad_files: DataFrame, table: Table
) -> tuple[DataFrame, DataFrame]:
    """Report ``bad_files`` and return the remaining files' records and the persisted report rows."""
    rejected_files = report(bad_files, "files refused", table.reports).rows
    return records.join(rejected_files, "file_name", "left_anti"), rejected_files


def validate_csv(
    records: DataFrame, csv_format: CsvFormat, table: Table
) -> tuple[DataFrame, DataFrame]:
    """Validate CSV files for ``table``; return the valid files' parsed records and the rejected files."""
    valid_records, rejected_files = _reject_bad_files(
        records, find_malformed_files(records, csv_format), table
    )
    return parse_records(valid_records, csv_format), rejected_files


def load_csv(records: DataFrame, csv_format: CsvFormat, table: Table) -> DataFrame:
    """Append the data records from well-formed files to a lookup table."""
    parsed_records, rejected_files = validate_csv(records, csv_format, table)
    table.append(parsed_records)
    return rejected_files


def load_csv_files(pattern: str, csv_format: CsvFormat, table: Table) -> DataFrame:
    """Run :func:`load_csv` on the files matching ``pattern``."""
    return load_csv(read_csv_records(table.spark, pattern), csv_format, table)


def backfill(records: DataFrame, table: Table) -> DataFrame:
    """Append archives with no conversion errors to the flat table, preserving their stored IDs."""
    valid_records, rejected_files = _reject_bad_files(
        records, history.find_invalid_files(records), table
    )
    table.append(history.convert_records(valid_records))
    return rejected_files


def backfill_files(
    pattern: str, table: Table, schema: StructType | None = None
) -> DataFrame:
    """Run :func:`backfill` on the Avro files matching ``pattern``."""
    return backfill(read_archives(table.spark, pattern, schema), table)
