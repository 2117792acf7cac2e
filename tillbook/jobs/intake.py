"""Ingest untyped feeds into the customer and order-line tables with database insert semantics."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.functions.text import empty_as_null, parse_strictly
from tillbook.operators.constraints import (
    Rule,
    describe_violations,
    build_value_rules,
    with_generated_ids,
)
from tillbook.operators.frames import union_all
from tillbook.operators.joins import with_match_flag
from tillbook.schemas import (
    CUSTOMER_INTAKE,
    CUSTOMERS,
    ITEM_INTAKE,
    ITEMS,
    Field,
    Table,
)
from tillbook.sources.stored import AppendTable
from tillbook.sources.tables import read_shop, read_table
from tillbook.workspace import resolve_output_folder, stage


class IngestionTable:
    """An append-only target table for a feed, with a quarantine table for rejected rows.

    Both store each row's ``intake_id``, so redelivered rows are processed only once.
    """

    def __init__(self, spark: SparkSession, folder: str, table: Table, feed: Table):
        self._key = table.key
        schema = f"{table.schema}, intake_id bigint"
        quarantine_schema = f"{feed.schema}, reason string"
        self.table = AppendTable(spark, f"{folder}/{table.name}", schema)
        self.quarantine = AppendTable(
            spark, f"{folder}/quarantine/{feed.name}", quarantine_schema
        )

    def start_from(self, df: DataFrame) -> None:
        """Write the initial rows, unless the table is already initialised."""
        self.table.append(df.withColumn("intake_id", F.lit(None)), batch=0)

    def load(self, validated: DataFrame) -> None:
        """Append the ``typed`` values of new rows, quarantining any with a rejection ``reason``."""
        processed_ids = union_all(
            df.select("intake_id") for df in (self.appended(), self.quarantine.read())
        )
        new_rows = stage(validated.join(processed_ids, "intake_id", "left_anti"))
        is_rejected = F.col("reason").isNotNull()
        accepted = new_rows.filter(~is_rejected).select("intake_id", "typed.*")
        with_ids = with_generated_ids(
            accepted, self.table.read(), self._key, ["intake_id"]
        )
        self.table.append(with_ids, self.table.next_batch())
        self.quarantine.append(
            new_rows.filter(is_rejected), self.quarantine.next_batch()
        )

    def appended(self) -> DataFrame:
        """Return the rows ingested from the feed, excluding the initial load."""
        return self.table.read().filter(F.col("intake_id").isNotNull())


def _parse_columns(table: Table) -> Column:
    """Parse the non-key string columns into a struct of their declared types, applying defaults."""

    def parse_field(field: Field) -> Column:
        raw = F.col(field.name)
        value = raw if field.type == "string" else parse_strictly(raw, field.type)
        return F.coalesce(value, F.lit(field.default)).alias(field.name)

    return F.struct(*map(parse_field, table.fields[1:]))


def _build_type_rules(table: Table) -> list[Rule]:
    def build_rule(field: Field) -> Rule:
        raw = F.col(field.name)
        parse_failed = raw.isNotNull() & parse_strictly(raw, field.type).isNull()
        return Rule(field.name, "type", parse_failed)

    return [build_rule(field) for field in table.fields[1:] if field.type != "string"]


def validate_forms(forms: DataFrame) -> DataFrame:
    """Deduplicate and parse sign-up forms, listing rule violations. Values are not trimmed."""
    fields = [empty_as_null(F.col(name)).alias(name) for name in CUSTOMERS.columns[1:]]
    reason = describe_violations(
        [*build_value_rules(CUSTOMERS), *_build_type_rules(CUSTOMERS)]
    )
    return (
        forms.distinct()
        .select(F.struct("*").alias("form"), *fields)
        .select(
            "form.*", _parse_columns(CUSTOMERS).alias("typed"), reason.alias("reason")
        )
    )


def validate_lines(
    lines: DataFrame, orders: DataFrame, products: DataFrame
) -> DataFrame:
    """Deduplicate and parse raw order lines, recording the first validation error for each."""
    columns = ITEMS.columns[1:]
    tokens = F.split("line", ",", len(columns) + 1)
    fields = {
        name: empty_as_null(F.get("pieces", index))
        for index, name in enumerate(columns)
    }
    parsed = (
        lines.distinct()
        .withColumn("pieces", tokens)
        .withColumns(fields)
        .transform(with_match_flag, orders, "order_id", "has_order")
        .transform(with_match_flag, products, "product_id", "has_product")
    )
    # The last field (discount) is optional.
    well_formed = (
        F.array_size("pieces").isin(len(columns) - 1, len(columns)).eqNullSafe(True)
    )
    reason = (
        F.when(~well_formed, "malformed")
        .when(describe_violations(_build_type_rules(ITEMS)).isNotNull(), "bad_value")
        .when(F.col("order_id").isNotNull() & ~F.col("has_order"), "unknown_order")
        .when(
            F.col("product_id").isNotNull() & ~F.col("has_product"), "unknown_product"
        )
    )
    typed = _parse_columns(ITEMS)
    return parsed.select(*lines.columns, typed.alias("typed"), reason.alias("reason"))


def customer_intake_load(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Load valid sign-up forms as customers with generated ids, and return those customers."""
    intake = IngestionTable(
        spark, resolve_output_folder(spark, output), CUSTOMERS, CUSTOMER_INTAKE
    )
    intake.start_from(read_table(spark, source, CUSTOMERS))
    intake.load(validate_forms(read_table(spark, source, CUSTOMER_INTAKE)))
    return intake.appended().drop("intake_id")


def item_intake_load(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Load valid text lines as order lines with generated ids, and return every line's status."""
    intake = IngestionTable(
        spark, resolve_output_folder(spark, output), ITEMS, ITEM_INTAKE
    )
    shop = read_shop(spark, source)
    intake.start_from(shop.items)
    intake.load(
        validate_lines(
            read_table(spark, source, ITEM_INTAKE), shop.orders, shop.products
        )
    )

    loaded = intake.appended().select(
        "intake_id", F.lit("loaded").alias("status"), *ITEMS.columns
    )
    rejected = intake.quarantine.read().select(
        "intake_id", F.col("reason").alias("status")
    )
    return union_all([loaded, rejected])
