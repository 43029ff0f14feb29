"""File utilities for any Hadoop-compatible file system that Spark can access."""

from pyspark.sql import SparkSession


def _get_fs_and_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the absolute path, including the scheme of the file system that Spark would use."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def to_qualified_uri(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path as a percent-encoded URI, for libraries other than Spark."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toUri().toASCIIString()


def make_dirs(spark: SparkSession, path: str) -> None:
    """Create a directory and its parents if they do not exist."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    if not fs.exists(hadoop_path):
        fs.mkdirs(hadoop_path)


class TemporaryDir:
    """A directory deleted on :meth:`remove` or application exit. The path must not exist yet."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.path = path
        self._file_system, self._location = _get_fs_and_path(spark, path)
        if self._file_system.exists(self._location):
            raise FileExistsError(path)
        self._file_system.mkdirs(self._location)
        self._file_system.deleteOnExit(self._location)

    def remove(self) -> None:
        self._file_system.delete(self._location, True)
        self._file_system.cancelDeleteOnExit(self._location)


def list_visible_entries(spark: SparkSession, folder: str) -> list[str]:
    """List the entry names in ``folder``, excluding the hidden ones that Spark ignores."""
    fs, hadoop_path = _get_fs_and_path(spark, folder)
    entries = fs.listStatus(hadoop_path) if fs.exists(hadoop_path) else []
    names = (entry.getPath().getName() for entry in entries)
    return [name for name in names if not name.startswith(("_", "."))]


def list_entries_at_depth(spark: SparkSession, folder: str, depth: int) -> list[str]:
    """List the relative paths of visible entries ``depth`` levels below ``folder``."""
    paths = list_visible_entries(spark, folder)
    for _ in range(depth - 1):
        paths = [
            f"{p}/{name}"
            for p in paths
            for name in list_visible_entries(spark, f"{folder}/{p}")
        ]
    return paths


def move(spark: SparkSession, source: str, target: str) -> None:
    """Rename a file or directory within its file system, failing if ``target`` exists."""
    fs, target_path = _get_fs_and_path(spark, target)
    if fs.exists(target_path):
        raise FileExistsError(target)
    fs.mkdirs(target_path.getParent())
    if not fs.rename(_get_fs_and_path(spark, source)[1], target_path):
        raise OSError(f"could not move {source} to {target}")


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small file into a string."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return stream.readAllBytes().decode()
    finally:
        stream.close()


def write_text(spark: SparkSession, path: str, text: str) -> None:
    fs, hadoop_path = _get_fs_and_path(spark, path)
    stream = fs.create(hadoop_path)
    try:
        stream.write(text.encode())
    finally:
        stream.close()


def write_marker(
    spark: SparkSession, folder: str, name: str, line: str | None = None
) -> None:
    """Atomically write a one-line marker file to ``folder``."""
    write_text(spark, f"{folder}/_{name}", f"{line or name}\n")
    move(spark, f"{folder}/_{name}", f"{folder}/{name}")
