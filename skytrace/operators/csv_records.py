"""Strict parsing of CSV records into a declared, all-string schema.

A field either contains no commas, quotes or line breaks, or is enclosed in double quotes with inner
quotes doubled. An unquoted empty field is null and a quoted one is an empty string.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from skytrace import schemas
from skytrace.operators.rows import with_columns_no_pushdown

# Possessive quantifiers keep matching linear and avoid stack overflows on long fields.
_FIELD_PATTERN = r'(?:"[^"]*+(?:""[^"]*+)*+"|[^",\r\n]*+)'


@dataclass(frozen=True)
class CsvFormat:
    schema: StructType
    allow_short_records: bool = False
    allow_line_breaks: bool = False

    def fault(self) -> Column:
        """Return the validation error for the record in ``csv_text``, or null if it is valid."""
        text = F.col("csv_text")
        max_commas = len(self.schema) - 1
        min_commas = 0 if self.allow_short_records else max_commas
        has_invalid_line_break = (
            F.lit(False) if self.allow_line_breaks else text.rlike(r"[\r\n]")
        )
        return (
            F.when(has_invalid_line_break, "line break")
            .when(
                text.rlike(
                    rf"\A{_FIELD_PATTERN}(?:,{_FIELD_PATTERN}){{{min_commas},{max_commas}}}+\z"
                ),
                None,
            )
            .when(is_well_quoted(text), "field count")
            .otherwise("quoting")
        )


TYPES_CSV = CsvFormat(schemas.AIRCRAFT_TYPES)
REGISTRY_CSV = CsvFormat(
    schemas.REGISTRY, allow_short_records=True, allow_line_breaks=True
)


def is_well_quoted(text: Column) -> Column:
    """Check that every field in a record is well-formed, regardless of the field count."""
    return text.rlike(rf"\A{_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+\z")


def filter_data_records(records: DataFrame) -> DataFrame:
    """Drop headers and empty records, but keep a ``runaway_header`` so it is reported as malformed."""
    is_runaway_header = (
        F.col("runaway_header") if "runaway_header" in records.columns else F.lit(False)
    )
    is_data = (F.col("record_no") != 1) & (F.col("csv_text") != "")
    return records.filter(is_data | is_runaway_header).drop("runaway_header")


def find_malformed_files(records: DataFrame, csv_format: CsvFormat) -> DataFrame:
    """Return one row per malformed file, with its malformed record count and first error."""
    errors = (
        filter_data_records(records)
        .withColumn("fault", csv_format.fault())
        .dropna(subset="fault")
    )
    files = errors.groupBy("file_name").agg(
        F.count("*").alias("bad_records"),
        F.min(F.struct("record_no", "fault")).alias("first"),
    )
    return files.select("file_name", "bad_records", "first.*")


def parse_records(records: DataFrame, csv_format: CsvFormat) -> DataFrame:
    """Replace the ``csv_text`` of well-formed data records with the parsed schema columns."""
    tokens = F.regexp_extract_all(
        F.concat("csv_text", F.lit(",")), F.lit(f"({_FIELD_PATTERN}),"), 1
    )
    tokenized = with_columns_no_pushdown(
        filter_data_records(records), fields=F.transform(tokens, _unquote)
    )
    columns = {
        name: F.get("fields", index)
        for index, name in enumerate(csv_format.schema.names)
    }
    return tokenized.withColumns(columns).drop("csv_text", "fields")


def _unquote(token: Column) -> Column:
    unescaped = F.replace(
        F.substring(token, 2, F.length(token) - 2), F.lit('""'), F.lit('"')
    )
    return F.when(token.startswith('"'), unescaped).when(token != "", token)
