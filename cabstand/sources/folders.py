"""Directory operations on any file system Spark is configured for.

PySpark has no public API to list, create or rename directories, so these use Hadoop's FileSystem.
"""

from collections.abc import Iterable

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted names directly under `folder`, or an empty list if it does not exist."""
    file_system, path = _get_fs_and_path(spark, folder)
    if not file_system.exists(path):
        return []
    return sorted(status.getPath().getName() for status in file_system.listStatus(path))


def get_size_bytes(spark: SparkSession, pattern: str) -> int:
    """Return the total size of all files at or under a path, which may be a Spark-style glob."""
    file_system, path = _get_fs_and_path(spark, pattern)
    matches = file_system.globStatus(path) or []
    return sum(
        file_system.getContentSummary(match.getPath()).getLength() for match in matches
    )


def make_folder(spark: SparkSession, folder: str) -> None:
    """Create `folder` and its parents if they do not exist."""
    file_system, path = _get_fs_and_path(spark, folder)
    file_system.mkdirs(path)


def find_existing_paths(
    spark: SparkSession, folder: str, names: Iterable[str]
) -> list[str]:
    """Return the paths of the `names` that exist in `folder`, without listing the directory."""
    file_system, _ = _get_fs_and_path(spark, folder)
    to_hadoop_path = spark._jvm.org.apache.hadoop.fs.Path
    paths = (f"{folder}/{name}" for name in names)
    return [path for path in paths if file_system.exists(to_hadoop_path(path))]


def rename_folder(spark: SparkSession, folder: str, new_path: str) -> None:
    """Rename `folder` to `new_path`, which must be on the same file system and must not exist."""
    (file_system, src), (_, dst) = _get_fs_and_path(spark, folder), _get_fs_and_path(
        spark, new_path
    )
    file_system.mkdirs(dst.getParent())
    if file_system.exists(dst) or not file_system.rename(src, dst):
        raise OSError(f"{folder} could not be renamed to {new_path}")


def qualify_path(spark: SparkSession, folder: str) -> str:
    """Return the fully qualified URI of `folder`, which resolves identically in any session."""
    file_system, path = _get_fs_and_path(spark, folder)
    return file_system.makeQualified(path).toString()


def _get_fs_and_path(spark: SparkSession, folder: str) -> tuple[JavaObject, JavaObject]:
    path = spark._jvm.org.apache.hadoop.fs.Path(folder)
    return path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()), path
