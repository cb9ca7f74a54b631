"""Helpers for Python tasks on executors: shipping this package and accessing files in shared storage."""

import io
import uuid

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext

from creditloom.shipping import ship_package

__all__ = ["create_task_file", "open_file", "open_stream", "ship_package"]


def create_task_file(folder_uri: str, suffix: str) -> tuple[str, pa.NativeFile]:
    """Create a file unique to this task attempt, and return its name and output stream.

    Tasks record their files in a manifest table that Spark commits, and readers only open files listed there.
    Output from failed or speculative attempts that did not commit is therefore never read.
    """
    file_system, folder = FileSystem.from_uri(folder_uri)
    file_system.create_dir(folder)
    file_name = (
        f"part-{TaskContext.get().partitionId():06d}-{uuid.uuid4().hex[:12]}{suffix}"
    )
    return file_name, file_system.open_output_stream(
        f"{folder}/{file_name}", compression=None, buffer_size=2**20
    )


def open_stream(uri: str) -> io.BufferedReader:
    """Open a file for sequential reading, decompressing it based on its extension."""
    file_system, path = FileSystem.from_uri(uri)
    return io.BufferedReader(file_system.open_input_stream(path), 2**20)


def open_file(uri: str) -> pa.NativeFile:
    """Open a file for random-access reading."""
    file_system, path = FileSystem.from_uri(uri)
    return file_system.open_input_file(path)
