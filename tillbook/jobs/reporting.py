"""Build the full report from one dated CSV snapshot, without reading the source tables."""

from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.jobs.refresh import EXPORT_FOLDER, YEAR_END_RUN, import_snapshot
from tillbook.operators.frames import union_all
from tillbook.plans.marts import build_marts
from tillbook.report.calendar import REPORT_CALENDAR, Calendar
from tillbook.report.details import (
    category_hierarchy,
    customer_detail,
    product_detail,
    profit_matrix,
)
from tillbook.report.model import NO_SLICERS, Slicers, validate_many_to_one
from tillbook.report.pages import (
    customer_segments_page,
    product_performance_page,
    profit_analysis_page,
    sales_overview_page,
)
from tillbook.report.trends import yoy_profit_by_category
from tillbook.session import run_concurrently
from tillbook.sources.snapshots import SnapshotFolder
from tillbook.sources.tables import read_shop
from tillbook.workspace import resolve_output_folder, short_lived_scratch, store_all

_PAGES = (
    sales_overview_page,
    product_performance_page,
    customer_segments_page,
    profit_analysis_page,
)


def write_report(
    snapshots: SnapshotFolder,
    run_date: date | None,
    folder: str,
    slicers: Slicers = NO_SLICERS,
    calendar: Calendar = REPORT_CALENDAR,
) -> DataFrame:
    """Import a complete snapshot, by default the latest, and write every visual's dataset from it.

    Returns the union of the four pages, where ``slicer`` is the selected year or tier.
    """
    spark = snapshots.spark
    marts_path = f"{folder}/imported"
    validate_many_to_one(import_snapshot(snapshots, marts_path, run_date)._asdict())

    def write_details() -> None:
        details = {
            "category_hierarchy": category_hierarchy(spark, marts_path, slicers),
            "product_detail": product_detail(spark, marts_path, slicers, calendar),
            "customer_detail": customer_detail(
                spark, marts_path, slicers.of_customers(), calendar
            ),
            "profit_matrix": profit_matrix(spark, marts_path, slicers, calendar),
            "yoy_profit_by_category": yoy_profit_by_category(
                spark, marts_path, slicers, calendar
            ),
        }
        store_all(details, folder)

    page_writers = [
        partial(page, spark, marts_path, folder, slicers, calendar) for page in _PAGES
    ]
    with short_lived_scratch():
        *page_dfs, _ = run_concurrently(spark, [*page_writers, write_details])
    column_renames = {"year_slicer": "slicer", "tier_slicer": "slicer"}
    pages = union_all(
        df.withColumnsRenamed(column_renames).withColumn("page", F.lit(page.__name__))
        for page, df in zip(_PAGES, page_dfs, strict=True)
    )
    return pages.select(
        "page", "slicer", "visual", "label", "customer_id", "measure", "value"
    )


def report_from_snapshot(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    slicers: Slicers = NO_SLICERS,
    calendar: Calendar = REPORT_CALENDAR,
    run_date: date = YEAR_END_RUN,
) -> DataFrame:
    """Export a CSV snapshot, and compute the four-page report from that snapshot alone."""
    folder = resolve_output_folder(spark, output)
    snapshots = SnapshotFolder(spark, f"{folder}/{EXPORT_FOLDER}")
    with short_lived_scratch():
        snapshots.write(build_marts(read_shop(spark, source), calendar.end), run_date)
    return write_report(snapshots, run_date, f"{folder}/report", slicers, calendar)
