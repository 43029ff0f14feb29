"""DDL helpers that register Parquet directories as tables in the Spark catalog."""

import json
from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import SparkSession
from pyspark.sql.types import StructField, StructType

from skytrace.schemas import COLUMN_DESCRIPTIONS

# Spark's placeholder for a null value in partition directory names.
NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


def identifier(*parts: str) -> str:
    return ".".join("`" + part.replace("`", "``") + "`" for part in parts)


def _quote_literal(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def _format_partition_spec(column: str, value: str) -> str:
    return f"{identifier(column)} = {'NULL' if value == NULL_PARTITION else _quote_literal(value)}"


def _format_column_ddl(field: StructField) -> str:
    description = COLUMN_DESCRIPTIONS.get(field.name)
    comment = f" COMMENT {_quote_literal(description)}" if description else ""
    return f"{identifier(field.name)} {field.dataType.simpleString()}{comment}"


def create_namespace(
    spark: SparkSession, name: str, path: str, description: str
) -> None:
    spark.sql(f"""
        CREATE NAMESPACE IF NOT EXISTS {name}
        COMMENT {_quote_literal(description)} LOCATION {_quote_literal(path)}
    """)


def get_table_location(spark: SparkSession, name: str) -> str | None:
    """Return the table's location, or None if the table is not in the catalog."""
    if not spark.catalog.tableExists(name):
        return None
    return json.loads(spark.sql(f"DESCRIBE TABLE EXTENDED {name} AS JSON").first()[0])[
        "location"
    ]


def create_table(
    spark: SparkSession,
    name: str,
    path: str,
    *,
    schema: StructType,
    partitions: Sequence[str],
    description: str,
    labels: Mapping[str, str],
) -> None:
    """Create an external table if it does not exist, and recover the partitions at ``path``."""
    if spark.catalog.tableExists(name):
        sync_partitions(spark, name)
        return
    properties = ", ".join(
        f"{_quote_literal(key)} = {_quote_literal(value)}"
        for key, value in labels.items()
    )
    spark.sql(f"""
        CREATE TABLE {name} ({", ".join(map(_format_column_ddl, schema))})
        USING parquet
        PARTITIONED BY ({", ".join(map(identifier, partitions))})
        LOCATION {_quote_literal(path)}
        COMMENT {_quote_literal(description)}
        TBLPROPERTIES ({properties})
    """)
    spark.catalog.recoverPartitions(name)


def add_partitions(
    spark: SparkSession, name: str, path: str, partition_dirs: Iterable[str]
) -> None:
    """Register ``partition_dirs``, given relative to the table's ``path``, in the catalog."""
    clauses = []
    for partition_dir in partition_dirs:
        spec = ", ".join(
            _format_partition_spec(*segment.split("=", 1))
            for segment in partition_dir.split("/")
        )
        clauses.append(
            f"PARTITION ({spec}) LOCATION {_quote_literal(f'{path}/{partition_dir}')}"
        )
    if clauses:
        spark.sql(f"ALTER TABLE {name} ADD IF NOT EXISTS {' '.join(clauses)}")


def sync_partitions(spark: SparkSession, name: str) -> None:
    """Add and drop catalog partitions to match the table's partition directories."""
    spark.sql(f"REPAIR TABLE {name} SYNC PARTITIONS")
