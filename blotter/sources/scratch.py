"""Materialize intermediate results on the cluster's shared storage so that they survive executor loss."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from blotter.sources.folders import create_unique_folder, remove_if_owned

_scope_folder: ContextVar[str | None] = ContextVar("scope_folder", default=None)


def get_shared_root(spark: SparkSession) -> str:
    """The folder named by spark.checkpoint.dir. Only a local session may leave it unset."""
    sc = spark.sparkContext
    if root := spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir():
        return root
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="blotter-"))
    return sc.getCheckpointDir()


def resolve_output_folder(spark: SparkSession, target: str | None = None) -> str:
    """Return `target` if given, otherwise a new shared folder that is deleted when the application exits."""
    return target or create_unique_folder(
        spark, get_shared_root(spark), "blotter", temporary=True
    )


def write_and_read(
    df: DataFrame, path: str, read_session: SparkSession | None = None
) -> DataFrame:
    """Write Parquet to a path that must not exist yet and read it back, using `read_session` if given."""
    df.write.parquet(path)
    return (read_session or df.sparkSession).read.schema(df.schema).parquet(path)


def materialize(df: DataFrame, read_session: SparkSession | None = None) -> DataFrame:
    """Eagerly compute `df` once and truncate its lineage.

    Unlike a checkpoint, Parquet gives downstream plans accurate size statistics and supports column pruning.
    """
    folder = resolve_output_folder(df.sparkSession, _scope_folder.get())
    return write_and_read(df, f"{folder}/{uuid.uuid4().hex}", read_session)


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """On exit, delete everything `materialize` wrote inside the block, so repeated loads don't accumulate files."""
    folder = resolve_output_folder(spark)
    token = _scope_folder.set(folder)
    try:
        yield
    finally:
        _scope_folder.reset(token)
        remove_if_owned(spark, folder)
