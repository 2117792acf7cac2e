import uuid
from datetime import date
from decimal import Decimal
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from tests.comparing import assert_same_rows
from tests.shops import values
from tillbook.schemas import CUSTOMERS, ITEMS, ORDERS
from tillbook.sources.catalog import ShopCatalog
from tillbook.sources.stored import AppendTable, PartitionedTable, UpsertTable
from tillbook.sources.tables import read_shop
from tillbook.sources.totals import RunningTotals
from tillbook.workspace import (
    IterationCheckpointer,
    create_scratch_folder,
    get_shared_folder,
    short_lived_scratch,
    stage,
    stage_result_with_cleanup,
    store,
)

KEY_VALUE_SCHEMA = "key string, value int"


@pytest.fixture
def rows(spark):
    return lambda *pairs: spark.createDataFrame(list(pairs), KEY_VALUE_SCHEMA)


@pytest.fixture
def failing(rows):
    """Return a DataFrame that raises on evaluation, simulating a job failure during a write."""
    return stage(rows(("a", 0))).withColumn(
        "value", F.raise_error("stopped").cast("int")
    )


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    def make_fake_session(master, conf):
        context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
        return SimpleNamespace(sparkContext=context, conf=conf)

    assert (
        get_shared_folder(
            make_fake_session("yarn", {"spark.checkpoint.dir": "hdfs:///x"})
        )
        == "hdfs:///x"
    )
    assert Path(get_shared_folder(make_fake_session("local[2]", {}))).is_dir()
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(make_fake_session("yarn", {}))


def test_short_lived_scratch_removes_only_folders_created_in_context(spark):
    outer_dir = Path(create_scratch_folder(spark))
    with short_lived_scratch():
        inner_dir = Path(create_scratch_folder(spark))
        assert inner_dir.is_dir()
    assert outer_dir.is_dir() and not inner_dir.exists()


def test_superseded_staged_tables_are_removed(spark, rows):
    def get_staging_dir(staged_df):
        return Path(staged_df.inputFiles()[0].removeprefix("file:")).parent

    checkpointer = IterationCheckpointer()
    intermediate_dfs = []
    first_df = checkpointer.stage(rows(("a", 1)))
    second_df = checkpointer.stage(first_df)
    assert not get_staging_dir(first_df).exists() and values(second_df, "value") == [1]

    def build_result():
        intermediate_dfs.append(stage(second_df))
        return intermediate_dfs[0]

    assert values(stage_result_with_cleanup(spark, build_result), "value") == [1]
    assert (
        not get_staging_dir(intermediate_dfs[0]).exists()
        and get_staging_dir(second_df).exists()
    )


def test_stage_supports_dotted_column_names(rows):
    assert stage(rows(("a", 1)).toDF("a.b", "c")).first().asDict() == {
        "a.b": "a",
        "c": 1,
    }


def test_store_replaces_dataset_only_on_success_and_keeps_backup(
    spark, rows, failing, folder
):
    path = f"{folder}/data"
    store(rows(("a", 1)), path)
    with pytest.raises(Exception, match="stopped"):
        store(failing, path)
    assert values(spark.read.parquet(path), "value") == [1]

    assert values(store(rows(("b", 2)), path), "value") == [2]
    assert len(list(Path(folder).glob(".previous-data-*/_SUCCESS"))) == 1


def test_append_table_skips_duplicate_and_incomplete_batches(
    spark, rows, failing, folder
):
    table = AppendTable(spark, folder, KEY_VALUE_SCHEMA)
    assert table.read().isEmpty()
    table.append(rows(("a", 1)), 0)
    table.append(rows(("a", 9)), 0)
    with pytest.raises(Exception, match="stopped"):
        table.append(failing, 1)
    assert (table.batches(), values(table.read(), "value")) == ([0], [1])

    table.append(rows(("a", 2)), 1)
    assert values(table.read(), "value") == [1, 2]


def test_upsert_table_keeps_latest_row_across_compactions(spark, rows, tmp_path):
    table = UpsertTable(
        spark,
        str(tmp_path / "odd [name] {1}"),
        KEY_VALUE_SCHEMA,
        ["key"],
        compact_after=2,
    )
    batches = [{"a": 0, None: 0}, {"b": 1}, {None: 2}, {"a": None}, {}, {"b": 5}]
    expected = {}
    for batch_id, batch in enumerate(batches):
        table.upsert(rows(*batch.items()), batch_id)
        expected.update(batch)
        assert_same_rows(table.read(), rows(*expected.items()))
    assert len({Path(file).parent for file in table.read().inputFiles()}) <= 2
    assert values(table.lookup(rows((None, 7), ("c", 7))), "key", "value") == [
        (None, 2)
    ]
    with pytest.raises(ValueError, match="comes after"):
        table.upsert(rows(), -1)


def test_partitioned_lookup_reads_one_partition_per_compacted_segment(
    spark, rows, tmp_path
):
    path = str(tmp_path / "odd [name] {1}")
    table = UpsertTable(
        spark, path, KEY_VALUE_SCHEMA, ["key"], F.xxhash64("key"), 2, rows_per_part=4
    )
    expected = {}
    for batch_id, size in enumerate([40, 3, 3, 3, 9, 2]):
        changes = dict.fromkeys([None, *map(str, range(size))], batch_id)
        table.upsert(rows(*changes.items()), batch_id)
        expected.update(changes)
    assert_same_rows(table.read(), rows(*expected.items()))
    assert len(table.read().inputFiles()) > 10
    for key in (None, "7", "39"):
        matched_df = table.lookup(rows((key, 0)))
        assert (
            values(matched_df, "value") == [expected[key]]
            and len(matched_df.inputFiles()) <= 2
        )


def test_partitions_are_replaced_or_emptied_without_touching_others(
    spark, rows, failing, folder
):
    table = PartitionedTable(spark, folder, KEY_VALUE_SCHEMA, "key")
    table.replace(rows(("a", 1), ("b", 2), ("c", 3), (None, 4)))
    snapshot_df = table.read()
    with pytest.raises(Exception, match="stopped"):
        table.replace(failing, {"a"})
    assert values(table.read(), "value") == [1, 2, 3, 4]

    table.replace(rows(("a", 10), ("c", 30)), {"a", "b", None})
    assert values(table.read(), "key", "value") == [("a", 10), ("c", 3)]
    assert values(table.read({"c"}), "value") == [3]
    assert values(snapshot_df, "value") == [1, 2, 3, 4]
    assert len(list(Path(folder).glob("batch_*/key=c"))) == 1


def test_running_totals_count_each_order_once_after_failure(spark, folder, monkeypatch):
    totals = RunningTotals(spark, folder, "day date", "units bigint")

    def make_batch(*lines):
        return spark.createDataFrame(
            list(lines), "day date, order_id string, units long"
        )

    def raise_interrupted(*args):
        raise InterruptedError

    day = date(2024, 1, 1)
    totals.add(make_batch((day, "A", 1), (None, "B", 2)), 10)
    with monkeypatch.context() as patched, pytest.raises(InterruptedError):
        patched.setattr(UpsertTable, "upsert", raise_interrupted)
        totals.add(make_batch((day, "C", 4)), 15)

    retry_df = make_batch((day, "C", 4), (day, "A", 8), (None, "B", None))
    totals.add(retry_df, 20)
    totals.add(retry_df, 20)
    assert values(totals.read(), "day", "total_orders", "units") == [
        (None, 1, 2),
        (day, 2, 13),
    ]


def test_files_read_per_batch_do_not_grow_with_history(spark, folder, monkeypatch):
    table_options = {"compact_after": 2, "rows_per_part": 1}
    totals = RunningTotals(spark, folder, "day date", "units bigint", **table_options)
    original_lookup = UpsertTable.lookup
    files_read = []

    def counting_lookup(table, keys):
        matched_df = original_lookup(table, keys)
        files_read.append(sum(folder in file for file in matched_df.inputFiles()))
        return matched_df

    monkeypatch.setattr(UpsertTable, "lookup", counting_lookup)
    days = [date(2024, 1, day) for day in (1, 2, 1, 3, 4, 5, 6, 7, 1)]
    for batch_id, day in enumerate(days):
        batch_df = spark.sql("SELECT ? AS day, 'A' AS order_id, 1L AS units", [day])
        totals.add(batch_df, batch_id)
    assert files_read[8] == files_read[2] == 2
    assert values(totals.read(), "total_orders", "units", by="day") == [
        (1, 3),
        *[(1, 1)] * 6,
    ]


def test_catalog_applies_defaults_and_generates_ids(spark, folder):
    catalog = ShopCatalog(spark, "defaults")
    catalog.create_tables(folder)
    for names in (["Ben", "Ann"], ["Cy"]):
        catalog.load_rows(
            spark.createDataFrame(zip(names), "customer_name string"), CUSTOMERS
        )
    catalog.load_rows(
        spark.createDataFrame([(7, 2)], "item_id long, quantity int"), ITEMS
    )

    shop = catalog.read_shop()
    actual = values(shop.customers, "customer_id", "customer_name", "country")
    assert actual == [(1, "Ann", "India"), (2, "Ben", "India"), (3, "Cy", "India")]
    assert values(shop.items, "item_id", "discount") == [(7, Decimal("0.00"))]
    with pytest.raises(ValueError, match="does not generate"):
        catalog.load_rows(spark.createDataFrame([(1,)], "customer_id long"), ORDERS)


def test_catalog_does_not_drop_managed_table(spark, rows, folder):
    spark.sql("CREATE NAMESPACE occupied")
    rows(("a", 1)).write.saveAsTable(f"occupied.{ITEMS.name}")
    with pytest.raises(ValueError, match="not an external table"):
        ShopCatalog(spark, "occupied").create_tables(folder)
    assert spark.table(f"occupied.{ITEMS.name}").count() == 1
