"""The report's star schema: the sales fact table, its dimension tables and slicers."""

from __future__ import annotations

from collections.abc import Callable, Collection, Iterable, Mapping
from dataclasses import dataclass, replace
from datetime import date
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.files import HadoopFiles, read_parquet
from tillbook.functions.text import tidy_label
from tillbook.operators.joins import join_null_safe
from tillbook.plans.cleaning import (
    CORRECTED_COLUMNS,
    impute_and_cap,
    build_report_fact,
    repartition_lines_by_product,
)
from tillbook.plans.customers import RECENCY_DATE
from tillbook.plans.marts import build_marts
from tillbook.plans.performance import sales_by_product
from tillbook.plans.scoring import score_customers
from tillbook.report.calendar import REPORT_CALENDAR, Calendar
from tillbook.schemas import ITEMS
from tillbook.sources.snapshots import SNAPSHOT_SCHEMAS, Marts
from tillbook.sources.tables import Shop, read_shop, table_path
from tillbook.workspace import resolve_output_folder, short_lived_scratch, store_all

# Maps each dimension table to its join key, which must be unique in that table.
RELATIONSHIP_KEYS = {
    "customer_clv": "customer_id",
    "rfm_segmentation": "customer_id",
    "product_performance": "product_id",
    "calendar": "calendar_date",
}

# Dimension columns that can be joined to the fact table. The dicts map alias to source column.
CUSTOMER_LOOKUPS = (
    "clv_estimate",
    "clv_tier",
    "first_order_date",
    "last_order_date",
    "recency_days",
    "frequency",
    "monetary",
    "r_score",
    "f_score",
    "m_score",
    "rfm_score",
    "rfm_segment",
)
PRODUCT_LOOKUPS = {
    "product_revenue": "total_revenue",
    "product_margin_pct": "profit_margin_pct",
}
CALENDAR_LOOKUPS = {
    "calendar_year": "year",
    "calendar_quarter": "quarter",
    "calendar_month": "month_year",
}


class SlicerError(ValueError):
    """Raised when a report cannot apply a given slicer."""


@dataclass(frozen=True)
class Slicers:
    """The selected values for each slicer. A row must match a value in every slicer that is set.

    Labels are compared in normalized form, and nulls never match.
    """

    order_year: Collection[int] | None = None
    region: Collection[str] | None = None
    segment: Collection[str] | None = None
    category: Collection[str] | None = None
    clv_tier: Collection[str] | None = None
    rfm_segment: Collection[str] | None = None

    def __post_init__(self) -> None:
        for column, values in self.picked.items():
            if isinstance(values, str | int):
                raise TypeError(
                    f"the {column} slicer takes a list of values, not {values!r}"
                )

    @property
    def picked(self) -> dict[str, Collection]:
        return {
            column: values
            for column, values in vars(self).items()
            if values is not None
        }

    def of_customers(self) -> Slicers:
        """Return a copy with only the customer-level slicers."""
        return replace(self, order_year=None, region=None, category=None)

    def with_prior_years(self) -> Slicers:
        """Return slicers that also include the year before each selected year, for comparison."""
        if self.order_year is None:
            return self
        return replace(
            self,
            order_year={year - offset for year in self.order_year for offset in (0, 1)},
        )

    def restrict(self, df: DataFrame) -> DataFrame:
        """Filter ``df`` by the slicers, skipping any whose column is missing."""
        for column, values in self.picked.items():
            if column in df.columns:
                df = df.filter(F.col(column).isin(list(values)))
        return df


NO_SLICERS = Slicers()


@dataclass(frozen=True)
class ReportModel:
    """The fact table and its many-to-one relationships to customers, products and the calendar.

    Filters propagate only from the dimensions to the fact table: selecting a tier filters sales,
    but selecting a year or region does not filter the customer marts. Slicers never change a
    customer's tier or segment.

    ``catalogue`` is a cheaper source of product names than ``products``. If ``fully_cleaned`` is
    false, :meth:`sales` imputes and caps values when the affected columns are requested.
    """

    fact: DataFrame
    load_customers: Callable[[], DataFrame]
    products: DataFrame
    calendar: Calendar = REPORT_CALENDAR
    catalogue: DataFrame | None = None
    fully_cleaned: bool = True

    @classmethod
    def from_shop(
        cls,
        shop: Shop,
        as_of: date = RECENCY_DATE,
        calendar: Calendar = REPORT_CALENDAR,
    ) -> ReportModel:
        """Build a lazily evaluated model directly from the source tables."""
        return cls(
            fact=build_report_fact(shop),
            load_customers=lambda: score_customers(shop, as_of),
            products=sales_by_product(shop),
            calendar=calendar,
            catalogue=shop.products,
            fully_cleaned=False,
        )

    @classmethod
    def from_marts(
        cls, marts: Marts, calendar: Calendar = REPORT_CALENDAR
    ) -> ReportModel:
        """Build a model from stored or imported marts."""
        scores = marts.rfm_segmentation.drop("customer_name", "segment")
        customers = marts.customer_clv.join(scores, "customer_id", "full")
        return cls(
            marts.sales_fact, lambda: customers, marts.product_performance, calendar
        )

    @cached_property
    def customers(self) -> DataFrame:
        """One row per buyer with CLV, tier, RFM scores and segment. Labels are not normalized."""
        return self.load_customers()

    @cached_property
    def clean_fact(self) -> DataFrame:
        """The fact table with shipping times imputed and margins capped."""
        return self.fact if self.fully_cleaned else impute_and_cap(self.fact)

    @property
    def product_names(self) -> DataFrame:
        products = self.products if self.catalogue is None else self.catalogue
        return products.select("product_id", "product_name")

    def selected_customers(self, slicers: Slicers = NO_SLICERS) -> DataFrame:
        """Return :attr:`customers` filtered by the three customer-level slicers."""
        raw_segment = F.col("segment")
        normalized = self.customers.withColumns(
            {"_typed": raw_segment, "segment": tidy_label(raw_segment)}
        )
        return (
            slicers.restrict(normalized)
            .withColumn("segment", F.col("_typed"))
            .drop("_typed")
        )

    def sales(
        self, slicers: Slicers = NO_SLICERS, columns: Iterable[str] = ()
    ) -> DataFrame:
        """Return the fact rows that match the slicers.

        Lookup columns, shipping time and line margin are included only if listed in ``columns``.
        """
        required_cols = {*columns, *slicers.picked}
        skip_cleaning = required_cols.isdisjoint(CORRECTED_COLUMNS)
        df = self.fact.drop(*CORRECTED_COLUMNS) if skip_cleaning else self.clean_fact
        if customer_cols := [
            name for name in CUSTOMER_LOOKUPS if name in required_cols
        ]:
            df = df.join(
                self.customers.select("customer_id", *customer_cols),
                "customer_id",
                "left",
            )
        if not required_cols.isdisjoint(PRODUCT_LOOKUPS):
            products = _select_renamed(
                self.products, {"product_id": "product_id", **PRODUCT_LOOKUPS}
            )
            df = join_null_safe(df, products, ["product_id"], "left")
        if not required_cols.isdisjoint(CALENDAR_LOOKUPS):
            date_dim = self.calendar.days(df.sparkSession)
            date_dim = _select_renamed(
                date_dim, {"order_date": "calendar_date", **CALENDAR_LOOKUPS}
            )
            # Safe to broadcast: one row per calendar day, regardless of data volume.
            df = df.join(F.broadcast(date_dim), "order_date", "left")
        return slicers.restrict(df)


def _select_renamed(df: DataFrame, alias_to_column: dict[str, str]) -> DataFrame:
    return df.select(
        *(F.col(column).alias(alias) for alias, column in alias_to_column.items())
    )


def read_model(
    spark: SparkSession,
    source: str,
    calendar: Calendar = REPORT_CALENDAR,
    lazy: bool = True,
) -> ReportModel:
    """Load the model from a directory of either stored marts or source tables.

    Marts are written by an import or by :func:`store_model`, and need no joins, cleaning or
    scoring. For source tables, recency is measured from the calendar's end date. If ``lazy`` is
    false, line item product IDs are scanned eagerly, which can save one shuffle of the line items
    in jobs that read all sales.
    """
    fs = HadoopFiles(spark)
    if fs.exists(f"{source}/sales_fact") and not fs.exists(table_path(source, ITEMS)):
        schemas = {mart: SNAPSHOT_SCHEMAS[mart].lower() for mart in Marts._fields}
        marts = (
            read_parquet(spark, schemas[mart], f"{source}/{mart}") for mart in schemas
        )
        return ReportModel.from_marts(Marts(*marts), calendar)
    shop = read_shop(spark, source)
    model = ReportModel.from_shop(shop, calendar.end, calendar)
    return (
        model
        if lazy
        else replace(model, fact=build_report_fact(repartition_lines_by_product(shop)))
    )


def validate_many_to_one(tables: Mapping[str, DataFrame]) -> None:
    """Raise ``ValueError`` if a dimension has duplicate join keys, which would fan out fact rows."""
    for name in sorted(RELATIONSHIP_KEYS.keys() & tables.keys()):
        key = RELATIONSHIP_KEYS[name]
        if (
            duplicate := tables[name]
            .groupBy(key)
            .count()
            .filter(F.col("count") > 1)
            .first()
        ):
            raise ValueError(
                f"{name} has {duplicate['count']} rows with {key} {duplicate[key]}"
            )


def store_model(
    marts: Marts, output_dir: str, calendar: Calendar = REPORT_CALENDAR
) -> ReportModel:
    """Write the marts and calendar as typed tables, validate their keys and return the model."""
    date_dim = calendar.days(marts.sales_fact.sparkSession)
    tables = store_all({**marts._asdict(), "calendar": date_dim}, output_dir)
    validate_many_to_one(tables)
    return ReportModel.from_marts(Marts(*map(tables.get, Marts._fields)), calendar)


def star_model(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    calendar: Calendar = REPORT_CALENDAR,
) -> DataFrame:
    """Write the report model and return the fact rows joined to their dimensions."""
    output_dir = f"{resolve_output_folder(spark, output)}/model"
    with short_lived_scratch():
        model = store_model(
            build_marts(read_shop(spark, source), calendar.end), output_dir, calendar
        )
    columns = [
        "order_id",
        "order_date",
        "customer_id",
        "product_id",
        "quantity",
        "selling_price",
        "discount",
        "revenue",
        "clv_estimate",
        "clv_tier",
        "rfm_score",
        "rfm_segment",
        *PRODUCT_LOOKUPS,
        *CALENDAR_LOOKUPS,
    ]
    return model.sales(columns=columns).select(*columns)
