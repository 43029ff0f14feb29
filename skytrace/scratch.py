"""Intermediate results, written to shared storage so that they survive executor loss."""

import functools
import tempfile
import uuid
import weakref

from pyspark.sql import DataFrame, SparkSession

from skytrace.sources.files import TemporaryDir

SCRATCH_DIR_SETTING = "spark.checkpoint.dir"
_SUCCESS_MARKER = "mapreduce.fileoutputcommitter.marksuccessfuljobs"
_MATERIALIZED_DIRS: weakref.WeakKeyDictionary[DataFrame, TemporaryDir] = (
    weakref.WeakKeyDictionary()
)


@functools.cache
def _get_local_scratch_dir() -> str:
    return tempfile.mkdtemp(prefix="skytrace-")


def get_scratch_dir(spark: SparkSession) -> str:
    """Return the directory set by ``spark.checkpoint.dir``, which is optional only in local mode."""
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(SCRATCH_DIR_SETTING, None) or sc.getCheckpointDir()
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if sc.master == "local" or sc.master.startswith("local["):
        return _get_local_scratch_dir()
    raise RuntimeError(
        f"set {SCRATCH_DIR_SETTING} to a folder that all executors share"
    )


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique, unused path under the scratch directory."""
    return f"{get_scratch_dir(spark)}/skytrace/{prefix}-{uuid.uuid4().hex}"


def create_temp_dir(spark: SparkSession, prefix: str) -> str:
    """Create a scratch subdirectory that is deleted when the application exits."""
    return TemporaryDir(spark, new_scratch_path(spark, prefix)).path


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to Parquet files that are deleted on application exit, and read it back.

    This truncates the lineage, for iterative algorithms and reuse. Unlike a checkpoint, the result
    has accurate size statistics: Spark broadcasts it only if it is small, and size estimates do
    not compound across iterations until planning takes longer than execution.
    """
    spark = df.sparkSession
    temp_dir = TemporaryDir(spark, new_scratch_path(spark, "step"))
    df.write.option(_SUCCESS_MARKER, False).parquet(temp_dir.path, mode="append")
    materialized_df = spark.read.schema(df.schema).parquet(temp_dir.path)
    _MATERIALIZED_DIRS[materialized_df] = temp_dir
    return materialized_df


def replace_materialized(old_df: DataFrame, new_df: DataFrame) -> DataFrame:
    """Materialize ``new_df``, then delete any files that :func:`materialize` wrote for ``old_df``.

    This keeps at most two iterations of a loop on disk. ``old_df`` must not be read afterwards.
    """
    materialized_df = materialize(new_df)
    if temp_dir := _MATERIALIZED_DIRS.pop(old_df, None):
        temp_dir.remove()
    return materialized_df
