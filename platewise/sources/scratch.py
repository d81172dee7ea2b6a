"""Shared scratch storage for intermediate results, accessible to all executors.

Results are stored under ``spark.checkpoint.dir``, so they survive executor loss. Each application
creates its own folder there, which is deleted when the application exits. Jobs clean up their
tables earlier with ``temporary_stages`` and ``staged``.
"""

import tempfile
import threading
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import wraps
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from platewise.sources import files

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"
_SHUFFLE_CLEAN_UP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_run_folders: dict[str, str] = {}
_saved_settings: list[str] = []
_lock = threading.RLock()
# The tables staged so far in the innermost ``temporary_stages`` block, if there is one.
_temporary: ContextVar[list[tuple[SparkSession, str]] | None] = ContextVar(
    "stages", default=None
)


def get_checkpoint_folder(spark: SparkSession) -> str:
    """Return the session's configured checkpoint folder.

    Falls back to the system temporary folder only in local mode.
    """
    context = spark.sparkContext
    configured_folder = (
        spark.conf.get(SHARED_FOLDER_SETTING, None) or context.getCheckpointDir()
    )
    if configured_folder:
        return configured_folder
    if context.master.startswith("local"):
        return Path(tempfile.gettempdir()).as_uri()
    raise RuntimeError(
        f"set {SHARED_FOLDER_SETTING} to a folder that all executors can reach"
    )


def _get_or_create_run_folder(spark: SparkSession) -> str:
    app_id = spark.sparkContext.applicationId
    with _lock:
        if app_id not in _run_folders:
            folder = f"{get_checkpoint_folder(spark).rstrip('/')}/platewise-{uuid.uuid4().hex}"
            files.make_temporary_folder(spark, folder)
            _run_folders[app_id] = folder
        return _run_folders[app_id]


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in this application's scratch folder."""
    return f"{_get_or_create_run_folder(spark)}/{prefix}-{uuid.uuid4().hex[:12]}"


def resolve_output_path(spark: SparkSession, folder: str | None, name: str) -> str:
    """Return ``<folder>/<name>``, or a scratch path if no folder is given."""
    return f"{folder}/{name}" if folder else new_scratch_path(spark, name)


def _store(
    rows: DataFrame, cleanup_paths: list[tuple[SparkSession, str]] | None
) -> DataFrame:
    spark = rows.sparkSession
    path = new_scratch_path(spark, "stage")
    rows.write.parquet(path)
    if cleanup_paths is not None:
        cleanup_paths.append((spark, path))
    return spark.read.schema(rows.schema).parquet(path)


def stage(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` as Parquet and return the stored table.

    Downstream steps read only the columns they need, and Spark plans their joins using the
    table's actual size. Row order is not preserved.
    """
    return _store(rows, _temporary.get())


@contextmanager
def temporary_stages() -> Iterator[None]:
    """Delete the tables staged inside the block on exit. They must not be read afterwards."""
    cleanup_paths: list[tuple[SparkSession, str]] = []
    token = _temporary.set(cleanup_paths)
    try:
        yield
    finally:
        _temporary.reset(token)
        for spark, path in cleanup_paths:
            files.remove_temporary_subfolder(spark, path)


@contextmanager
def _eager_shuffle_cleanup(spark: SparkSession) -> Iterator[None]:
    """Configure Spark to delete each query's shuffle files as soon as the query finishes."""
    with _lock:
        _saved_settings.append(spark.conf.get(_SHUFFLE_CLEAN_UP_SETTING))
        spark.conf.set(_SHUFFLE_CLEAN_UP_SETTING, "true")
    try:
        yield
    finally:
        with _lock:
            spark.conf.set(_SHUFFLE_CLEAN_UP_SETTING, _saved_settings.pop())


def staged(compute: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Decorate a function to stage its result and delete its intermediate tables and shuffle files.

    The function's first argument must be a DataFrame or a SparkSession.
    """

    @wraps(compute)
    def wrapper(source: DataFrame | SparkSession, *args, **kwargs) -> DataFrame:
        spark = source if isinstance(source, SparkSession) else source.sparkSession
        outer_cleanup_paths = _temporary.get()
        with temporary_stages(), _eager_shuffle_cleanup(spark):
            return _store(compute(source, *args, **kwargs), outer_cleanup_paths)

    return wrapper


def checkpoint(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to the shared folder, preserving row order."""
    spark = rows.sparkSession
    with _lock:
        if spark.sparkContext.getCheckpointDir() is None:
            spark.sparkContext.setCheckpointDir(_get_or_create_run_folder(spark))
    return rows.checkpoint()
