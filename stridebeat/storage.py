"""Path helpers for any Hadoop-compatible file system."""

import re
from collections.abc import Iterator

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession

_MAX_SAMPLED_ENTRIES = 8


def join(folder: str, *parts: str) -> str:
    """Join `folder` and `parts` into a single path."""
    return "/".join([folder.rstrip("/"), *parts])


def basename(path: str) -> str:
    """Return the last component of a path."""
    return path.rpartition("/")[2]


def escape_glob(path: str) -> str:
    """Escape glob characters in `path` so that Spark's readers treat it literally."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)


def resolve(spark: SparkSession, path: str):
    """Return the Hadoop `FileSystem` and `Path` objects for `path`."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including its scheme."""
    file_system, hadoop_path = resolve(spark, path)
    return file_system.makeQualified(hadoop_path).toString()


def depth(spark: SparkSession, path: str) -> int:
    """Return the number of components in `path`, counted from the file system root."""
    file_system, hadoop_path = resolve(spark, path)
    return file_system.makeQualified(hadoop_path).depth()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at `path`."""
    file_system, hadoop_path = resolve(spark, path)
    return file_system.exists(hadoop_path)


def require_folder(spark: SparkSession, path: str) -> str:
    """Return `path`, or raise if absent so that missing input is not mistaken for empty input."""
    if not exists(spark, path):
        raise FileNotFoundError(f"there is no folder {path}")
    return path


def make_folder(spark: SparkSession, path: str) -> None:
    """Create a folder and its parents if they do not exist."""
    file_system, hadoop_path = resolve(spark, path)
    if not file_system.exists(hadoop_path):
        file_system.mkdirs(hadoop_path)


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small UTF-8 file, such as a job config."""
    file_system, hadoop_path = resolve(spark, path)
    if not file_system.exists(hadoop_path):
        raise FileNotFoundError(f"there is no file {path}")
    stream = file_system.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def folder_bytes(spark: SparkSession, folder: str) -> int:
    """Return the total size in bytes of all files under `folder`, recursively."""
    file_system, hadoop_path = resolve(spark, folder)
    return file_system.getContentSummary(hadoop_path).getLength()


def matches(spark: SparkSession, pattern: str) -> list[str]:
    """Return the paths that match a glob pattern."""
    file_system, hadoop_path = resolve(spark, pattern)
    return [
        status.getPath().toString()
        for status in file_system.globStatus(hadoop_path) or []
    ]


def glob_latest(spark: SparkSession, pattern: str) -> list[str]:
    """Return the glob matches with the latest modification time, including ties."""
    file_system, hadoop_path = resolve(spark, pattern)
    mtime_by_path = {
        status.getPath().toString(): status.getModificationTime()
        for status in file_system.globStatus(hadoop_path) or []
    }
    latest_mtime = max(mtime_by_path.values(), default=None)
    return [path for path, mtime in mtime_by_path.items() if mtime == latest_mtime]


def glob_exists(spark: SparkSession, pattern: str) -> bool:
    """Return whether any path matches a glob pattern; a trailing slash matches only folders."""
    file_system, hadoop_path = resolve(spark, pattern)
    statuses = file_system.globStatus(hadoop_path) or []
    return any(status.isDirectory() or not pattern.endswith("/") for status in statuses)


def _iter_entries(spark: SparkSession, folder: str) -> Iterator[str]:
    file_system, hadoop_path = resolve(spark, folder)
    if not file_system.isDirectory(hadoop_path):
        return
    statuses = file_system.listStatusIterator(hadoop_path)
    while statuses.hasNext():
        path = statuses.next().getPath().toString()
        if not basename(path).startswith(("_", ".")):
            yield path


def entries(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted files and subfolders of `folder`, skipping hidden ones as Spark does."""
    return sorted(_iter_entries(spark, folder))


def first_entry(spark: SparkSession, folder: str) -> str | None:
    """Return an arbitrary non-hidden entry of `folder`, or None if there is none."""
    return next(_iter_entries(spark, folder), None)


def sample_fan_outs(spark: SparkSession, path: str) -> list[int]:
    """Return the entry count at each level of one sampled branch of the tree under `path`.

    The product of the counts estimates the total number of files.
    """
    file_system, hadoop_path = resolve(spark, path)
    fan_outs = []
    while hadoop_path is not None and file_system.isDirectory(hadoop_path):
        statuses = file_system.listStatus(hadoop_path)
        fan_outs.append(n_entries := len(statuses))
        sample = [
            statuses[i]
            for i in range(0, n_entries, max(1, n_entries // _MAX_SAMPLED_ENTRIES))
        ]
        subfolders = [status.getPath() for status in sample if status.isDirectory()]
        hadoop_path = subfolders[len(subfolders) // 2] if subfolders else None
    return fan_outs


def move(spark: SparkSession, source: str, target: str) -> None:
    """Rename a file or folder. Raise `OSError` on failure, including moves across file systems."""
    source_fs, source_path = resolve(spark, source)
    target_fs, target_path = resolve(spark, target)
    try:
        if source_fs.equals(target_fs) and source_fs.rename(source_path, target_path):
            return
    except Py4JJavaError as error:
        raise OSError(f"cannot move {source} to {target}") from error
    raise OSError(f"cannot move {source} to {target}")
