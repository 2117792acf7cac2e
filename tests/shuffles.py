"""Helpers for inspecting Spark shuffle metrics, files and columns."""

import io
import re
import time
from collections.abc import Callable, Iterator
from contextlib import AbstractContextManager, contextmanager, redirect_stdout
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession


def track_shuffle_rows(spark: SparkSession) -> AbstractContextManager[list[int]]:
    """Yield a list, populated on exit with the shuffle rows written by each stage in the block."""
    return _track_stage_metric(spark, lambda stage: stage.shuffleWriteRecords())


def track_shuffle_bytes(spark: SparkSession) -> AbstractContextManager[list[int]]:
    """Like :func:`track_shuffle_rows`, but track shuffle bytes written."""
    return _track_stage_metric(spark, lambda stage: stage.shuffleWriteBytes())


@contextmanager
def _track_stage_metric(spark: SparkSession, measure: Callable) -> Iterator[list[int]]:
    sc = spark.sparkContext

    def get_stage_metrics() -> dict[int, int]:
        sc._jsc.sc().listenerBus().waitUntilEmpty()
        no_quantiles = sc._gateway.new_array(sc._jvm.double, 0)
        scala_stages = (
            sc._jsc.sc().statusStore().stageList(None, False, False, no_quantiles, None)
        )
        stages = sc._jvm.scala.jdk.javaapi.CollectionConverters.asJava(scala_stages)
        return {stage.stageId(): measure(stage) for stage in stages}

    last_stage_id = max(get_stage_metrics(), default=-1)
    metrics = []
    yield metrics
    metrics += [
        value
        for stage_id, value in get_stage_metrics().items()
        if stage_id > last_stage_id
    ]


@contextmanager
def shuffle_files_left(spark: SparkSession) -> Iterator[set[Path]]:
    """Yield a set, populated on exit with the shuffle files that the block left on disk."""
    local_dirs = (
        spark.sparkContext._jsc.sc()
        .env()
        .blockManager()
        .diskBlockManager()
        .localDirsString()
    )

    def list_shuffle_files() -> set[Path]:
        return {
            path for root in local_dirs for path in Path(root).glob("*/shuffle_*.data")
        }

    existing_files = list_shuffle_files()
    leaked_files = set()
    yield leaked_files
    # Spark removes shuffle files asynchronously, so wait briefly for cleanup.
    deadline = time.monotonic() + 3
    while list_shuffle_files() - existing_files and time.monotonic() < deadline:
        time.sleep(0.1)
    leaked_files |= list_shuffle_files() - existing_files


def get_shuffled_columns(df: DataFrame) -> set[str]:
    """Return the input column names of all shuffle exchanges in the physical plan."""
    with redirect_stdout(io.StringIO()) as plan:
        df.explain("formatted")
    exchange_inputs = re.findall(r"\) Exchange\nInput (.*)", plan.getvalue())
    return set(re.findall(r"(\w+)#", " ".join(exchange_inputs)))
