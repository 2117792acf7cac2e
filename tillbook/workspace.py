"""Storage helpers for staging intermediate tables and writing job output."""

import tempfile
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from contextvars import ContextVar
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tillbook.files import HadoopFiles, TemporaryFolder, parquet_writer, read_parquet
from tillbook.session import run_concurrently, is_local_mode

SHARED_FOLDER_CONFIG_KEY = "spark.checkpoint.dir"

_scoped_scratch_folders: ContextVar[list[TemporaryFolder]] = ContextVar(
    "short_lived_scratch"
)


def get_shared_folder(spark: SparkSession) -> str:
    """Return the folder shared by all executors. It must be configured except in local mode."""
    folder = (
        spark.conf.get(SHARED_FOLDER_CONFIG_KEY, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if folder:
        return folder
    if not is_local_mode(spark):
        raise RuntimeError(
            f"set {SHARED_FOLDER_CONFIG_KEY} to a folder that every executor can reach"
        )
    return tempfile.gettempdir()


def create_scratch_folder(spark: SparkSession) -> str:
    """Create a temporary folder on shared storage that is removed when the application ends."""
    return _create_temporary_folder(spark).path


def _create_temporary_folder(spark: SparkSession) -> TemporaryFolder:
    folder = HadoopFiles(spark).make_temporary_folder(
        get_shared_folder(spark), "tillbook"
    )
    _scoped_scratch_folders.get([]).append(folder)
    return folder


@contextmanager
def short_lived_scratch() -> Iterator[None]:
    """Remove scratch folders created in this context on exit. Streams must do this per batch."""
    created_folders: list[TemporaryFolder] = []
    token = _scoped_scratch_folders.set(created_folders)
    try:
        yield
    finally:
        _scoped_scratch_folders.reset(token)
        for folder in created_folders:
            folder.remove()


def resolve_output_folder(spark: SparkSession, output: str | None) -> str:
    """Return the given output folder, or a new scratch folder if none is provided."""
    return output or create_scratch_folder(spark)


def store(rows: DataFrame, path: str, partition_by: Sequence[str] = ()) -> DataFrame:
    """Write ``rows`` as Parquet, replacing any existing dataset, and read the result back."""
    spark = rows.sparkSession
    HadoopFiles(spark).publish(
        path, parquet_writer(rows).partitionBy(*partition_by).parquet
    )
    stored_df = read_parquet(spark, rows.schema, path)
    return stored_df.select(*rows.columns) if partition_by else stored_df


def store_all(datasets: Mapping[str, DataFrame], folder: str) -> dict[str, DataFrame]:
    """Write datasets concurrently with :func:`store`, each to ``<folder>/<name>``."""
    spark = next(iter(datasets.values())).sparkSession
    write_tasks = [
        partial(store, df, f"{folder}/{name}") for name, df in datasets.items()
    ]
    return dict(zip(datasets, run_concurrently(spark, write_tasks), strict=True))


def stage(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` as a table on shared storage for reuse without recomputation.

    Unlike a cache, the table survives executor loss and truncates the lineage. It also gives Spark
    accurate size statistics for choosing join strategies and allows column pruning on each read.
    """
    return store(rows, f"{create_scratch_folder(rows.sparkSession)}/rows")


def stage_result_with_cleanup(
    spark: SparkSession, build_df: Callable[[], DataFrame]
) -> DataFrame:
    """Stage the result of ``build_df`` and remove any intermediate tables it staged."""
    path = f"{create_scratch_folder(spark)}/rows"
    with short_lived_scratch():
        return store(build_df(), path)


class IterationCheckpointer:
    """Checkpoints the state of an iterative computation, keeping only the latest checkpoint."""

    def __init__(self) -> None:
        self._latest: TemporaryFolder | None = None

    def stage(self, rows: DataFrame) -> DataFrame:
        """Stage ``rows`` before removing the previous checkpoint, which they may depend on."""
        folder = _create_temporary_folder(rows.sparkSession)
        staged_df = store(rows, f"{folder.path}/rows")
        if self._latest:
            self._latest.remove()
        self._latest = folder
        return staged_df
