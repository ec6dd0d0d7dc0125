"""Tables and files in the cluster's shared folder."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyarrow import NativeFile
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame

from starmart.session import new_run_dir


def saved(frame: DataFrame, label: str) -> DataFrame:
    """Write a frame once as Parquet under ``spark.checkpoint.dir`` and return it reread.

    This cuts the lineage: the files outlive any executor, and the planner knows their size.
    """
    spark = frame.sparkSession
    path = new_run_dir(spark, label)
    frame.write.parquet(path, compression="zstd")
    return spark.read.schema(frame.schema).parquet(path)


@contextmanager
def new_file(uri: str) -> Iterator[NativeFile]:
    """Write a file of a shared file system from inside a task; it appears only once complete."""
    system, path = FileSystem.from_uri(uri)
    system.create_dir(path.rpartition("/")[0])
    part = f"{path}.{uuid.uuid4().hex}.part"
    with system.open_output_stream(part) as out:
        yield out
    system.move(part, path)


def open_file(uri: str) -> NativeFile:
    """Open a file of a shared file system for reading at any place."""
    system, path = FileSystem.from_uri(uri)
    return system.open_input_file(path)
