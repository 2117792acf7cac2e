"""Shared streaming job infrastructure: file sources, checkpoints and backfills."""

from abc import ABC, abstractmethod
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillbook.files import HadoopFiles, literal_path, read_parquet
from tillbook.operators.batches import compute_batch_boundaries, batch_number
from tillbook.schemas import ITEMS, ORDER_UPDATES, ORDERS, RETURNS, Table
from tillbook.session import is_local_mode, temporary_defaults
from tillbook.sources.stored import UpsertTable
from tillbook.sources.tables import read_table
from tillbook.workspace import create_scratch_folder, short_lived_scratch

# Late rows must never be dropped, so there is no watermark and state must be kept on disk.
_ROCKSDB_STATE_STORE_CONFIG = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}

# Integer SQL expressions that give the arrival order of each table's rows.
_ARRIVAL_ORDER_EXPRESSIONS: Mapping[Table, str] = {
    ITEMS: "item_id",
    ORDERS: "unix_date(order_date)",
    RETURNS: "return_id",
    ORDER_UPDATES: "unix_micros(received_at)",
}


def deduplicate_stream(df: DataFrame) -> DataFrame:
    """Deduplicate a stream, emitting each distinct row in the first micro-batch that contains it.

    ``dropDuplicates`` would shuffle all duplicates of a row to one task, whereas an aggregation
    combines them map-side. A row is new if all its occurrences share one batch timestamp. The query
    must run in update mode, which emits only the rows updated by the current batch.
    """
    timestamped_df = df.withColumn("_batch_time", F.current_timestamp())
    is_new = F.min("_batch_time") == F.max("_batch_time")
    return (
        timestamped_df.groupBy(*df.columns)
        .agg(is_new.alias("_new"))
        .filter("_new")
        .drop("_new")
    )


class StreamingJob(ABC):
    """Base class for streaming queries over Parquet files in ``<folder>/inbox/<table name>``.

    The checkpoint and output tables are stored under the same folder. After a restart, Spark
    replays an interrupted micro-batch with the same batch ID, and the output tables skip IDs they
    have already committed. This gives exactly-once semantics.
    """

    inputs: tuple[Table, ...]

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    @abstractmethod
    def transform(self, *streams: DataFrame) -> DataFrame:
        """Build the streaming DataFrame from one stream per table in ``inputs``."""

    def prepare_batch(self, df: DataFrame) -> DataFrame:
        """Transform an output micro-batch before it is staged. Returns it unchanged by default."""
        return df

    @abstractmethod
    def store_batch(self, df: DataFrame, batch_id: int) -> None:
        """Write one micro-batch of query results to the output tables."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the current contents of the output tables."""

    def keyed_table(self, name: str, schema: str, *key: str) -> UpsertTable:
        """Return an upsert table for this job, hash-partitioned by its first key column."""
        return UpsertTable(
            self.spark, f"{self.folder}/{name}", schema, key, F.xxhash64(key[0])
        )

    def inbox(self, table: Table) -> str:
        return f"{self.folder}/inbox/{table.name}"

    def start(
        self, every: str | None = None, max_batch_bytes: int = 2**32
    ) -> StreamingQuery:
        """Start with trigger interval ``every``, e.g. ``"1 minute"``, or else ``availableNow``."""
        streams = [
            self.spark.readStream.schema(table.schema)
            .options(recursiveFileLookup=True, maxBytesPerTrigger=max_batch_bytes)
            .parquet(
                literal_path(HadoopFiles(self.spark).make_folder(self.inbox(table)))
            )
            for table in self.inputs
        ]
        trigger = {"processingTime": every} if every else {"availableNow": True}
        with temporary_defaults(self.spark, self._state_settings()):
            return (
                self.transform(*streams)
                .writeStream.outputMode("update")
                .option("checkpointLocation", f"{self.folder}/checkpoint")
                .foreachBatch(self._on_batch)
                .trigger(**trigger)
                .start()
            )

    def catch_up(self) -> None:
        """Resume from the checkpoint, process all available files, and stop."""
        self.start().awaitTermination()

    def backfill(self, source: str, n_deliveries: int = 3) -> DataFrame:
        """Replay the source tables through the job in arrival order and return its result.

        The input is split into ``n_deliveries`` chunks, and the query is restarted for each one.
        Rerunning a backfill delivers only the chunks that have not been delivered yet.
        """
        fs = HadoopFiles(self.spark)
        staging_folders = {
            table: self._split(source, table, n_deliveries) for table in self.inputs
        }
        for delivery_id in range(n_deliveries):
            for table, folder in staging_folders.items():
                if fs.exists(delivery_path := f"{folder}/delivery={delivery_id}"):
                    fs.move(
                        delivery_path, f"{self.inbox(table)}/backfill_{delivery_id}"
                    )
            self.catch_up()
        return self.result()

    def _state_settings(self) -> dict[str, str]:
        if not is_local_mode(self.spark):
            return _ROCKSDB_STATE_STORE_CONFIG
        # Each shuffle partition opens and commits a state store, so avoid the default of 200.
        n_cores = str(self.spark.sparkContext.defaultParallelism)
        return {**_ROCKSDB_STATE_STORE_CONFIG, "spark.sql.shuffle.partitions": n_cores}

    def _split(self, source: str, table: Table, n_deliveries: int) -> str:
        fs = HadoopFiles(self.spark)
        folder = f"{self.folder}/backfill/{table.name}"
        if not fs.exists(f"{folder}/_ready"):
            df = read_table(self.spark, source, table)
            sort_key = F.expr(_ARRIVAL_ORDER_EXPRESSIONS[table])
            delivery_id = batch_number(
                sort_key, compute_batch_boundaries(df, sort_key, n_deliveries)
            )
            writer = df.withColumn("delivery", delivery_id).write.partitionBy(
                "delivery"
            )
            fs.publish(folder, writer.parquet)
            fs.write_text(f"{folder}/_ready", "")
        return folder

    def _on_batch(self, df: DataFrame, batch_id: int) -> None:
        """Stage the micro-batch as Parquet, read it back in the job's session, and store it.

        The stateful plan must execute exactly once per batch, even if the batch is then skipped.
        The streaming session also disables AQE, which joins need in order to split skewed keys.
        """
        with short_lived_scratch():
            df, staging_path = (
                self.prepare_batch(df),
                f"{create_scratch_folder(self.spark)}/rows",
            )
            df.write.parquet(staging_path)
            self.store_batch(
                read_parquet(self.spark, df.schema, staging_path), batch_id
            )
