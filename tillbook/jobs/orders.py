"""Apply the order change log (CDC) to build each order's current state and full history.

Changes are ordered by ``changed_at`` and then ``update_id``, regardless of arrival order.
Every change is treated as newer than the order's row in the original table.
"""

from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.operators.batches import compute_batch_boundaries, batch_number
from tillbook.operators.frames import union_all
from tillbook.operators.joins import with_match_flag
from tillbook.operators.ranges import RangeWindow
from tillbook.operators.top import top_n_per_group
from tillbook.plans.performance import sales_by_month
from tillbook.schemas import ITEM_ENTRIES, ORDER_UPDATES, ORDERS
from tillbook.sources.stored import UpsertTable
from tillbook.sources.tables import read_shop, read_table
from tillbook.workspace import resolve_output_folder, stage, store

JANUARY_CLOSE = datetime(2025, 2, 1, tzinfo=UTC)


def is_delete() -> Column:
    """Return whether a change is a delete. All other changes contain the full new order row."""
    return F.col("change_type").eqNullSafe("delete")


def get_latest_changes(changes: DataFrame) -> DataFrame:
    """Return the latest change for each order."""
    newest_first = [F.desc("changed_at"), F.desc("update_id")]
    return top_n_per_group(changes, 1, ["order_id"], newest_first).drop("rank")


class OrderTable:
    """The stored order table, maintained by upserts from the change log.

    Each row records the change that wrote it, and deleted orders are kept as tombstones.
    This prevents stale, late-arriving changes from overwriting newer data or undoing a delete.
    """

    _SCHEMA = (
        f"{ORDERS.schema}, change_type string, changed_at timestamp, update_id bigint"
    )

    def __init__(self, spark: SparkSession, path: str):
        self._table = UpsertTable(
            spark, path, self._SCHEMA, ["order_id"], F.xxhash64("order_id")
        )

    def start_from(self, orders: DataFrame) -> None:
        """Write the original orders, unless the table is already initialised."""
        null_metadata = dict.fromkeys(
            ["change_type", "changed_at", "update_id"], F.lit(None)
        )
        self._table.upsert(orders.withColumns(null_metadata), batch=0)

    def merge(self, changes: DataFrame) -> None:
        """Upsert a batch of changes atomically, ignoring stale or already applied ones."""
        latest = stage(get_latest_changes(changes))
        sequence_key = F.struct("changed_at", "update_id")
        # Any change supersedes an original row, so most of the table need not be read.
        previously_changed = self._table.lookup(
            latest, among=F.col("update_id").isNotNull()
        )
        stored = previously_changed.select("order_id", sequence_key.alias("stored"))
        is_newer = F.col("stored").isNull() | (sequence_key > F.col("stored"))
        updates = latest.join(stored, "order_id", "left").filter(is_newer)
        self._table.upsert(updates, self._table.next_batch())

    def read(self) -> DataFrame:
        """Return the non-deleted orders, each with the id of its last change, if any."""
        current = self._table.read().filter(~is_delete())
        return current.select(
            *ORDERS.columns, F.col("update_id").alias("last_update_id")
        )


def build_order_history(orders: DataFrame, changes: DataFrame) -> DataFrame:
    """Build the SCD Type 2 history: every version of every order, with its validity interval.

    Only orders with changes are sorted, and skewed order ids are split across tasks.
    """
    changed_ids = stage(changes.select("order_id").distinct())
    orders = with_match_flag(orders, changed_ids, "order_id", "changed")
    events = union_all(
        [orders.filter("changed"), changes.drop("received_at").distinct()]
    )

    window = RangeWindow(order_by=["changed_at", "update_id"], by=["order_id"])
    state = F.when(~is_delete(), F.struct(*ORDERS.columns[1:]))
    lagged = window.lag(window.split(events), "state_before", state)
    transitions = stage(
        lagged.filter(~state.eqNullSafe(F.col("state_before"))).drop("state_before")
    )
    numbered = window.running_sums(transitions, {"version": (~is_delete()).cast("int")})
    versions = window.lead(numbered, "valid_to", F.col("changed_at")).filter(
        ~is_delete()
    )

    unchanged = orders.filter(~F.col("changed")).withColumn("version", F.lit(1))
    return union_all([versions, unchanged]).select(
        "order_id",
        F.col("version").cast("int"),
        *ORDERS.columns[1:],
        F.col("changed_at").alias("valid_from"),
        "valid_to",
        F.col("valid_to").isNull().alias("is_current"),
    )


def get_orders_as_of(history: DataFrame, moment: datetime) -> DataFrame:
    """Return the orders placed by ``moment``, with changes up to and including that time.

    An original row is valid from its order date, in the time zone of ``moment``, or has no lower
    bound if the date is null. If ``moment`` predates the change log, the oldest version is used.
    """
    is_placed = F.col("order_date").isNull() | (F.col("order_date") <= moment.date())
    has_started = F.col("valid_from").isNull() | (F.col("valid_from") <= moment)
    not_expired = F.col("valid_to").isNull() | (F.col("valid_to") > moment)
    return history.filter(is_placed & has_started & not_expired).select(*ORDERS.columns)


def orders_upsert(
    spark: SparkSession, source: str, output: str | None = None, n_batches: int = 3
) -> DataFrame:
    """Apply the change log in batches, in arrival order, and return the resulting orders.

    The first batch is replayed at the end to simulate redelivery after a feed loses its offset.
    """
    table = OrderTable(spark, f"{resolve_output_folder(spark, output)}/{ORDERS.name}")
    table.start_from(read_table(spark, source, ORDERS))

    changes = read_table(spark, source, ORDER_UPDATES)
    arrival_time = F.unix_micros("received_at")
    boundaries = compute_batch_boundaries(changes, arrival_time, n_batches)
    for batch in [*range(len(boundaries)), 0]:
        table.merge(changes.filter(batch_number(arrival_time, boundaries) == batch))
    return table.read()


def order_versions(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Write the history of every order, from which any past report can be reproduced."""
    orders = read_table(spark, source, ORDERS)
    changes = read_table(spark, source, ORDER_UPDATES)
    return store(
        build_order_history(orders, changes),
        f"{resolve_output_folder(spark, output)}/order_versions",
    )


def monthly_trend_as_of(
    spark: SparkSession, source: str, moment: datetime = JANUARY_CLOSE
) -> DataFrame:
    """Reproduce the monthly trend as of a past point in time.

    Orders placed and lines entered later are excluded. Lines with no entry time are included.
    """
    shop = read_shop(spark, source)
    history = build_order_history(shop.orders, read_table(spark, source, ORDER_UPDATES))
    entered_later = read_table(spark, source, ITEM_ENTRIES).filter(
        F.col("entered_at") > moment
    )
    items = shop.items.join(entered_later, "item_id", "left_anti")
    return sales_by_month(
        shop._replace(orders=get_orders_as_of(history, moment), items=items)
    )
