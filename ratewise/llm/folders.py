"""Files that tasks write to and read from a folder which all machines share."""

from __future__ import annotations

from pyarrow.fs import FileSystem
from pyspark.sql import SparkSession

from ratewise.session import new_folder


def shared_folder(spark: SparkSession, name: str) -> str:
    """A new folder for this call below the cluster's shared folder; returns its address."""
    folder = new_folder(spark, name)
    files, path = FileSystem.from_uri(folder)
    files.create_dir(path, recursive=True)
    return folder


def open_store(address: str) -> tuple[FileSystem, str]:
    """The file system and path of an address, in any task."""
    return FileSystem.from_uri(address)
