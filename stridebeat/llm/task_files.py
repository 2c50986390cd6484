"""Task-level file I/O on shared storage, for formats that Spark has no writer for."""

import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import SparkSession

from stridebeat import storage


def create_job_folder(spark: SparkSession, folder: str) -> str:
    """Create a job's output folder and return its fully qualified path. Fails if it exists."""
    if storage.exists(spark, folder):
        raise FileExistsError(f"{folder} exists already")
    storage.make_folder(spark, folder)
    return storage.qualify_path(spark, folder)


def get_task_path(folder: str, suffix: str) -> str:
    """Return this task's output path. Paths sort by partition id and are stable across retries."""
    return storage.join(folder, f"shard-{TaskContext.get().partitionId():08d}{suffix}")


@contextmanager
def create(path: str) -> Iterator[pa.NativeFile]:
    """Write to a temporary file and rename it on success, so `path` is never partially written."""
    file_system, resolved_path = _resolve_filesystem(path)
    temp_path = f"{resolved_path.rpartition('/')[0]}/.{uuid.uuid4().hex}"
    with file_system.open_output_stream(
        temp_path, compression=None, buffer_size=2**20
    ) as stream:
        yield stream
    file_system.move(temp_path, resolved_path)


def open_file(path: str) -> pa.NativeFile:
    """Open a file for reading its raw bytes."""
    file_system, resolved_path = _resolve_filesystem(path)
    return file_system.open_input_file(resolved_path)


def _resolve_filesystem(path: str) -> tuple[FileSystem, str]:
    return FileSystem.from_uri(quote(re.sub("^s3a:", "s3:", path), safe="/:@"))
