"""Intermediate tables kept in the cluster's shared folder."""

from __future__ import annotations

import shutil
import tempfile
import uuid

import numpy as np
from pyarrow.fs import FileSystem, FileType, LocalFileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.session import new_run_folder


def written(frame: DataFrame, label: str) -> DataFrame:
    """Write ``frame`` as Parquet to a new shared folder and read it back.

    The result no longer depends on the plan that made it, so later steps do
    not repeat that work and a lost executor only costs a re-read.
    """
    folder = new_run_folder(frame.sparkSession, label)
    frame.write.parquet(folder)
    return frame.sparkSession.read.schema(frame.schema).parquet(folder)


def use_small_batches(spark: SparkSession, rows: int = 1000) -> None:
    """Hand texts to Python in batches of ``rows`` from now on. Python workers
    live as long as the session and keep the memory of their largest batch."""
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", str(rows))


def join_measured(
    left: DataFrame, right: DataFrame, on: str | list[str], how: str = "inner", max_rows: int = 500_000, array_col: str | None = None,
) -> DataFrame:
    """Join with a stored table of narrow rows. It is broadcast when its
    measured size is within ``max_rows``; beyond that both sides are shuffled.
    With ``array_col`` the entries of that array count as rows."""
    rows = right.agg(F.sum(F.size(array_col))).first()[0] or 0 if array_col else right.count()
    return left.join(F.broadcast(right) if rows <= max_rows else right, on, how)


def shared_files(folder: str) -> tuple[FileSystem, str]:
    """File system and path of a shared folder given as a path or URI."""
    return FileSystem.from_uri(folder)


def put_file(folder: str, name: str, parts: list[bytes]) -> None:
    """Write a file whole or not at all, so that a repeated task is harmless."""
    files, path = shared_files(folder)
    files.create_dir(path, recursive=True)
    draft = f"{path}/.{name}-{uuid.uuid4().hex}"
    with files.open_output_stream(draft) as out:
        for part in parts:
            out.write(part)
    files.move(draft, f"{path}/{name}")


def map_file(folder: str, name: str, dtype: str) -> np.ndarray:
    """Memory-map an array written with ``put_file``. A folder on a mounted disk
    is mapped in place; from other stores the file is copied first and its name
    removed at once, so nothing stays behind when the process ends."""
    files, path = shared_files(folder)
    path = f"{path}/{name}"
    if files.get_file_info(path).size == 0:
        return np.empty(0, dtype)
    if isinstance(files, LocalFileSystem):
        return np.memmap(path, dtype, "r")
    with files.open_input_stream(path) as source, tempfile.NamedTemporaryFile() as copy:
        shutil.copyfileobj(source, copy)
        copy.flush()
        return np.memmap(copy.name, dtype, "r")


def ensure_file(folder: str, name: str) -> None:
    """Write an empty file where a split had nothing to write."""
    files, path = shared_files(folder)
    if files.get_file_info(f"{path}/{name}").type == FileType.NotFound:
        put_file(folder, name, [])
