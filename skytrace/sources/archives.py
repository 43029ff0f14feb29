"""Reader for Avro archives of historical messages."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

# Spark ships this class, while the short name "avro" needs the optional connector package.
AVRO_FORMAT = "org.apache.spark.sql.avro.AvroFileFormat"


def read_archives(
    spark: SparkSession, pattern: str, schema: StructType | None = None
) -> DataFrame:
    """Read the Avro files that match ``pattern``, including a ``file_name`` column.

    ``file_name`` is the file's path, unless the records already have that column, as in repacked
    archives. All files must have the same field types, which are inferred from one of them unless
    ``schema`` is given. Large files are split across tasks.
    """
    df = spark.read.load(pattern, format=AVRO_FORMAT, schema=schema)
    columns = {"file_name": F.col("_metadata.file_path")}
    columns |= {name.lower(): F.col(name) for name in df.columns}
    return df.select(*(column.alias(name) for name, column in columns.items()))
