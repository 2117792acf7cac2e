"""Streaming jobs over the order change log: current order state and hourly activity.

A change may be redelivered at any time, so both jobs keep deduplication state indefinitely.
"""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.jobs.orders import is_delete
from tillbook.schemas import ORDER_UPDATES
from tillbook.sources.stored import AppendTable
from tillbook.sources.totals import RunningTotals
from tillbook.streaming.job import StreamingJob, deduplicate_stream
from tillbook.workspace import resolve_output_folder

LATENESS_THRESHOLD = timedelta(hours=24)


class StreamingOrderState(StreamingJob):
    """Tracks each order's status (open, shipped or deleted) from its latest change by event time.

    The state is a fixed-size aggregate with partial aggregation before the shuffle, so a
    frequently updated order costs no more than any other.
    """

    inputs = (ORDER_UPDATES,)

    _SCHEMA = """
        order_id string, status string, last_update_id bigint, n_changes bigint,
        first_changed_at timestamp, last_changed_at timestamp"""

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self._orders = self.keyed_table("orders", self._SCHEMA, "order_id")

    def transform(self, changes_df: DataFrame) -> DataFrame:
        is_shipped = F.col("ship_date").isNotNull()
        status = (
            F.when(is_delete(), "deleted").when(is_shipped, "shipped").otherwise("open")
        )
        status_df = changes_df.select(
            "order_id", "update_id", "changed_at", status.alias("status")
        )
        return deduplicate_stream(status_df)

    def store_batch(self, df: DataFrame, batch_id: int) -> None:
        rename_map = {"update_id": "last_update_id", "changed_at": "last_changed_at"}
        updates_df = df.withColumns(
            {"n_changes": F.lit(1), "first_changed_at": F.col("changed_at")}
        )
        latest = F.max(F.struct("last_changed_at", "last_update_id", "status"))
        state_df = (
            self._orders.lookup(df)
            .unionByName(updates_df.withColumnsRenamed(rename_map))
            .groupBy("order_id")
            .agg(
                *(
                    latest[name].alias(name)
                    for name in ("status", *rename_map.values())
                ),
                F.sum("n_changes").alias("n_changes"),
                F.min("first_changed_at").alias("first_changed_at"),
            )
        )
        self._orders.upsert(state_df, batch_id)

    def result(self) -> DataFrame:
        return self._orders.read()


class StreamingOrderActivity(StreamingJob):
    """Counts changes by event-time hour (UTC) and type, tracking late arrivals separately.

    Lateness is the delay between a change's ``changed_at`` and ``received_at``. A watermark would
    depend on which other events had arrived, so replaying the same log could give different counts.
    """

    inputs = (ORDER_UPDATES,)

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self._hours = RunningTotals(
            spark,
            f"{folder}/hours",
            key="window_start timestamp, change_type string",
            figures="n_changes bigint, n_late bigint",
            dated_by=F.date_from_unix_date(
                (F.unix_seconds("window_start") / 86_400).cast("int")
            ),
        )
        self.late_changes = AppendTable(
            spark, f"{folder}/late_changes", ORDER_UPDATES.schema
        )

    def transform(self, changes_df: DataFrame) -> DataFrame:
        return deduplicate_stream(changes_df)

    def store_batch(self, df: DataFrame, batch_id: int) -> None:
        delay_micros = F.unix_micros("received_at") - F.unix_micros("changed_at")
        is_late = delay_micros > LATENESS_THRESHOLD // timedelta(microseconds=1)
        self.late_changes.append(df.filter(is_late), batch_id)

        per_order_df = (
            df.withColumn("window_start", F.window("changed_at", "1 hour")["start"])
            .withColumn("order_id", F.when(~is_late, F.col("order_id")))
            .groupBy("window_start", "change_type", "order_id")
            .agg(
                F.count_if(~is_late).alias("n_changes"),
                F.count_if(is_late).alias("n_late"),
            )
        )
        self._hours.add(per_order_df, batch_id)

    def result(self) -> DataFrame:
        hourly_df = self._hours.read().withColumnRenamed("total_orders", "n_orders")
        return hourly_df.select(
            "window_start", "change_type", "n_changes", "n_orders", "n_late"
        )


def stream_order_state(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Stream the change log and return the current state of every order."""
    folder = f"{resolve_output_folder(spark, output)}/live_order_state"
    return StreamingOrderState(spark, folder).backfill(source)


def stream_order_activity(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Stream the change log into hourly counts, counting changes over 24 hours late separately."""
    folder = f"{resolve_output_folder(spark, output)}/live_order_activity"
    return StreamingOrderActivity(spark, folder).backfill(source)
