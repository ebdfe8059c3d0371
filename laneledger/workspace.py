"""Scratch storage for intermediate results, shared by executors and resilient to executor loss."""

from __future__ import annotations

import atexit
import shutil
import tempfile
from collections.abc import Iterator
from contextlib import contextmanager, suppress
from contextvars import ContextVar
from pathlib import Path
from uuid import uuid4

from py4j.java_gateway import JavaObject
from py4j.protocol import Py4JError
from pyspark.sql import DataFrame, SparkSession

from laneledger.errors import WorkspaceError
from laneledger.filesystem import resolve_path
from laneledger.sinks.tables import write_table

# Maps each checkpoint directory to the scratch subfolder this process created in it.
_process_scratch_folders: dict[str, str] = {}

_scoped_scratch_folder: ContextVar[str | None] = ContextVar(
    "short_lived_folder", default=None
)


def new_scratch_folder(spark: SparkSession) -> str:
    """Name a new folder under ``spark.checkpoint.dir`` that lasts until this process ends."""
    if scoped_folder := _scoped_scratch_folder.get():
        return f"{scoped_folder}/{uuid4().hex}"
    checkpoint_dir = _get_checkpoint_dir(spark)
    if checkpoint_dir not in _process_scratch_folders:
        _process_scratch_folders[checkpoint_dir] = (
            f"{checkpoint_dir.rstrip('/')}/laneledger-{uuid4().hex}"
        )
        file_system, process_folder = resolve_path(
            spark, _process_scratch_folders[checkpoint_dir]
        )
        file_system.mkdirs(process_folder)
        atexit.register(_remove_process_scratch_folder, file_system, process_folder)
    return f"{_process_scratch_folders[checkpoint_dir]}/{uuid4().hex}"


@contextmanager
def short_lived_scratch(spark: SparkSession) -> Iterator[None]:
    """Delete the scratch folders created within this context when it exits."""
    folder = new_scratch_folder(spark)
    token = _scoped_scratch_folder.set(folder)
    try:
        yield
    finally:
        _scoped_scratch_folder.reset(token)
        _remove_process_scratch_folder(*resolve_path(spark, folder))


def resolve_output_path(spark: SparkSession, output_dir: str | None, name: str) -> str:
    """Return the path for ``name`` under ``output_dir``, falling back to a scratch folder."""
    return f"{output_dir or new_scratch_folder(spark)}/{name}"


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` once to a scratch table to truncate its lineage and give it a known size."""
    return write_table(df, new_scratch_folder(df.sparkSession))


def _get_checkpoint_dir(spark: SparkSession) -> str:
    sc = spark.sparkContext
    configured_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if configured_dir:
        return configured_dir
    if not sc.master.startswith("local"):
        raise WorkspaceError(
            "Set spark.checkpoint.dir to a folder that all executors share."
        )
    temp_dir = tempfile.mkdtemp(prefix="laneledger-")
    atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
    sc.setCheckpointDir(Path(temp_dir).as_uri())
    return sc.getCheckpointDir()


def _remove_process_scratch_folder(
    file_system: JavaObject, own_folder: JavaObject
) -> None:
    # Best-effort cleanup: the JVM may already have shut down.
    with suppress(Py4JError, ConnectionError):
        file_system.delete(own_folder, True)
