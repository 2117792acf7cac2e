"""Data cleaning for the sales fact table.

:func:`clean_extract` applies the cleaning steps to any raw fact table. The same result is much
cheaper to compute from the source tables, because their keys are unique: fact rows are duplicates
exactly when their five line columns match, and labels can be standardized once per customer,
product and order. :func:`build_report_fact` and :func:`clean_fact` use this approach.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from decimal import Decimal
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.functions.dates import month_label
from tillbook.functions.labels import age_group
from tillbook.functions.text import tidy_label
from tillbook.operators.copies import drop_copies
from tillbook.operators.frames import repartition_for_lookup, keys_with_salt
from tillbook.operators.joins import fits_broadcast
from tillbook.operators.quantiles import exact_quantiles
from tillbook.plans.fact import (
    COMPLETED,
    FACT_COLUMNS,
    RETURNED,
    build_fact_rows,
    line_economics,
    order_date_parts,
    build_raw_fact,
)
from tillbook.session import run_concurrently
from tillbook.sources.tables import Shop, read_shop
from tillbook.workspace import stage

# Deduplication key for order lines.
LINE_COLUMNS = ["order_id", "product_id", "quantity", "unit_price", "discount"]

# Extract rows that match on these columns are usually exact duplicates.
_DUPLICATE_CHECK_COLUMNS = ("order_id", "product_id", "quantity", "selling_price")

# Manually entered labels that the report groups by.
LABEL_COLUMNS = (
    "gender",
    "segment",
    "region",
    "ship_mode",
    "category",
    "sub_category",
    "order_status",
)

# Columns that are imputed or capped using statistics over all rows.
CORRECTED_COLUMNS = ("shipping_days", "profit_margin_pct")

# Columns that can be recomputed from the others in a fact table built from the source tables.
_DERIVED_COLUMNS = """
    order_year order_month month_name order_quarter month_year shipping_days age_group is_returned
    net_price revenue total_cost profit profit_margin_pct discount_pct
""".split()

MARGIN_CAP_QUANTILE = Decimal("0.99")


@dataclass(frozen=True)
class CorrectionStats:
    """Imputation and capping statistics over all valid rows; ``None`` if a column has no values."""

    shipping_days_median: Decimal | None
    margin_cap: Decimal | None

    def apply(self, fact: DataFrame) -> DataFrame:
        """Impute missing shipping times and cap outlier margins. Null margins stay null."""
        median = F.lit(self.shipping_days_median)
        cap = F.lit(self.margin_cap)
        margin = F.col("profit_margin_pct")
        return fact.withColumns(
            {
                "shipping_days": F.coalesce("shipping_days", median.cast("double")),
                "profit_margin_pct": F.when(margin > cap, cap)
                .otherwise(margin)
                .cast("double"),
            }
        )


def compute_correction_stats(
    fact: DataFrame,
    weight: str | None = None,
    cap_quantile: Decimal = MARGIN_CAP_QUANTILE,
) -> CorrectionStats:
    """Compute the exact median shipping time and the margin cap in one scan of valid rows."""
    probabilities = {"shipping_days": Decimal("0.5"), "profit_margin_pct": cap_quantile}
    quantiles = exact_quantiles(fact, probabilities, weight)
    return CorrectionStats(quantiles["shipping_days"], quantiles["profit_margin_pct"])


def is_valid_line(revenue: Column) -> Column:
    """Return whether a line is a valid sale, or null if unknown. Free and loss-making lines count."""
    return (F.col("quantity") > 0) & (revenue >= 0)


def parse_dates(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Convert string or timestamp columns to dates."""
    return rows.withColumns({name: F.to_date(name) for name in columns})


def filter_valid_lines(fact: DataFrame) -> DataFrame:
    return fact.filter(is_valid_line(F.col("revenue")))


def standardize_text(rows: DataFrame) -> DataFrame:
    """Trim and title-case the label columns present in ``rows``."""
    label_columns = [name for name in LABEL_COLUMNS if name in rows.columns]
    return rows.withColumns({name: tidy_label(F.col(name)) for name in label_columns})


def _build_label_mapping(rows: DataFrame) -> DataFrame:
    """Map each distinct nonstandard label (``_typed``) in materialized rows to its ``_tidy`` form."""
    labels = F.array(*(name for name in LABEL_COLUMNS if name in rows.columns)).cast(
        "array<string>"
    )
    raw_labels = rows.select(F.explode(labels).alias("_typed")).distinct()
    # Without staging, Spark would push the filter below ``distinct`` and standardize every row.
    label_mapping = stage(raw_labels.withColumn("_tidy", tidy_label(F.col("_typed"))))
    return label_mapping.filter(F.col("_typed") != F.col("_tidy"))


def _apply_label_mapping(rows: DataFrame, label_mapping: DataFrame) -> DataFrame:
    """Standardize labels by lookup, much cheaper than :func:`standardize_text` for small mappings."""
    if not fits_broadcast(label_mapping):
        return standardize_text(rows)
    for name in [name for name in LABEL_COLUMNS if name in rows.columns]:
        joined = rows.join(
            F.broadcast(label_mapping), F.col(name) == F.col("_typed"), "left"
        )
        rows = joined.withColumn(name, F.coalesce("_tidy", name)).drop(
            "_typed", "_tidy"
        )
    return rows


def with_report_columns(fact: DataFrame) -> DataFrame:
    """Add the discount percentage, age group, return flag and month label."""
    return fact.withColumns(
        {
            "discount_pct": (100 * F.col("discount")).cast("decimal(5,1)"),
            "age_group": age_group(F.col("age")),
            "is_returned": F.col("order_status").eqNullSafe(RETURNED).cast("int"),
            "month_year": month_label("order_date"),
        }
    )


def clean_extract(raw: DataFrame) -> DataFrame:
    """Clean a raw fact table without its source tables, such as an archived extract.

    Valid rows are staged once, and only potential duplicates are shuffled.
    """
    valid = stage(filter_valid_lines(parse_dates(raw, ["order_date", "ship_date"])))
    check_columns = [name for name in _DUPLICATE_CHECK_COLUMNS if name in valid.columns]
    steps = [
        partial(drop_copies, valid, check_columns),
        partial(_build_label_mapping, valid),
    ]
    deduplicated, label_mapping = run_concurrently(raw.sparkSession, steps)
    standardized = _apply_label_mapping(
        deduplicated.fillna({"discount": 0}), label_mapping
    )
    return with_report_columns(
        compute_correction_stats(deduplicated).apply(standardized)
    )


def build_standardized_fact(shop: Shop) -> DataFrame:
    """Build one fact row per row of ``shop.items``, with standardized labels and report columns.

    Also includes ``n_returns`` (null for orders with no returns) and the other source columns.
    """
    return_counts = shop.returns.groupBy("order_id").agg(
        F.count("*").alias("n_returns")
    )
    status = F.when(F.col("n_returns") > 0, RETURNED).otherwise(COMPLETED)
    standardized = shop._replace(
        customers=standardize_text(shop.customers),
        products=standardize_text(shop.products),
        orders=standardize_text(shop.orders).join(return_counts, "order_id", "left"),
    )
    return with_report_columns(
        build_fact_rows(standardized).withColumn("order_status", status)
    )


def repartition_lines_by_product(shop: Shop) -> Shop:
    """Repartition order lines so that deduplication and the product join share one shuffle.

    Eagerly scans the product IDs to detect skewed keys. Those keys are salted and their product
    rows replicated, so use the result only to build a fact table.
    """
    items, products = repartition_for_lookup(
        shop.items, shop.products, "product_id", LINE_COLUMNS
    )
    return shop._replace(items=items, products=products)


def build_deduplicated_fact(shop: Shop) -> DataFrame:
    """Return the distinct fact rows, valid or not, with their raw fact row count in ``copies``."""
    dedup_keys = keys_with_salt(shop.items, *LINE_COLUMNS)
    lines = shop.items.groupBy(*dedup_keys).agg(F.count("*").alias("n_lines"))
    raw_row_count = F.col("n_lines") * F.coalesce("n_returns", F.lit(1))
    report_columns = ["discount_pct", "age_group", "is_returned", "month_year"]
    fact = build_standardized_fact(shop._replace(items=lines))
    return fact.select(*FACT_COLUMNS, *report_columns, raw_row_count.alias("copies"))


def build_report_fact(shop: Shop) -> DataFrame:
    """Build the cleaned fact table without imputing shipping times or capping margins.

    It is fully lazy and needs no statistics pass, so prefer it when neither correction matters.
    """
    return filter_valid_lines(build_deduplicated_fact(shop)).drop("copies")


def stage_fact(fact: DataFrame) -> DataFrame:
    """Stage an uncorrected fact built from the source tables, recomputing derived columns on read."""
    lines = stage(fact.drop(*_DERIVED_COLUMNS)).withColumnRenamed(
        "selling_price", "unit_price"
    )
    return with_report_columns(line_economics(order_date_parts(lines))).select(
        *fact.columns
    )


def impute_and_cap(fact: DataFrame) -> DataFrame:
    """Impute and cap valid rows, staging them so the statistics and the result share one join."""
    fact = stage(fact)
    return compute_correction_stats(fact).apply(fact)


def clean_fact(shop: Shop) -> DataFrame:
    """Build the fully cleaned fact table."""
    fact = stage_fact(build_report_fact(repartition_lines_by_product(shop)))
    return compute_correction_stats(fact).apply(fact)


def read_report_fact(spark: SparkSession, source: str) -> DataFrame:
    """Read the source tables from a directory and apply :func:`build_report_fact`."""
    return build_report_fact(read_shop(spark, source))


def clean_sales_fact(spark: SparkSession, source: str) -> DataFrame:
    """Deduplicate sales, drop invalid lines, impute nulls, cap margins and standardize labels."""
    return clean_fact(read_shop(spark, source))


def clean_sales_extract(spark: SparkSession, source: str) -> DataFrame:
    """Clean the raw fact table using only its own columns, as for an archived extract."""
    return clean_extract(build_raw_fact(read_shop(spark, source)))
