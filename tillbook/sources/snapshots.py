"""Dated CSV snapshots of the four data marts, written by a refresh and read by the report."""

import json
from dataclasses import dataclass
from datetime import date, datetime
from typing import NamedTuple

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillbook.files import HadoopFiles, literal_path
from tillbook.functions.money import money_sum


class Marts(NamedTuple):
    """The cleaned sales fact table and the three customer and product marts."""

    sales_fact: DataFrame
    customer_clv: DataFrame
    rfm_segmentation: DataFrame
    product_performance: DataFrame


# The read schema of each snapshot. Column names match the CSV headers that the report expects.
SNAPSHOT_SCHEMAS = {
    "sales_fact": """
        order_id string, order_date date, ship_date date, ship_mode string, region string,
        order_year int, order_month int, month_name string, order_quarter int,
        shipping_days double, customer_id bigint, customer_name string, gender string, age int,
        city string, state string, segment string, product_id string, product_name string,
        category string, sub_category string, brand string, cost_price decimal(10,2),
        quantity int, selling_price decimal(10,2), discount decimal(4,2), net_price decimal(20,2),
        revenue decimal(20,2), total_cost decimal(20,2), profit decimal(20,2),
        profit_margin_pct double, order_status string, discount_pct decimal(5,1),
        age_group string, is_returned int, month_year string""",
    "customer_clv": """
        customer_id bigint, customer_name string, segment string, city string, state string,
        gender string, age int, total_orders bigint, total_revenue decimal(20,2),
        avg_order_value decimal(20,2), first_order_date date, last_order_date date,
        customer_lifespan_days int, clv_estimate decimal(20,2), clv_tier string""",
    "rfm_segmentation": """
        customer_id bigint, customer_name string, segment string, recency_days int,
        frequency bigint, monetary decimal(20,2), R_score int, F_score int, M_score int,
        RFM_score int, rfm_segment string""",
    "product_performance": """
        product_id string, product_name string, category string, sub_category string,
        brand string, total_units_sold bigint, total_revenue decimal(20,2),
        total_profit decimal(20,2), profit_margin_pct decimal(20,2)""",
}

# Standard CSV: quotes are escaped by doubling, backslashes are literal, and whitespace is kept.
_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# Values may contain line breaks, so the files are not splittable and must stay small.
ROWS_PER_FILE = 500_000

# Uncompressed CSV is many times larger than the source tables, so gzip exports above this count.
MOST_PLAIN_ROWS = 100_000
_GZIP_OPTIONS = {"compression": "gzip", "zlib.compress.level": "FOUR"}


def _header(mart: str) -> list[str]:
    return StructType.fromDDL(SNAPSHOT_SCHEMAS[mart]).names


def mart_columns(mart: str) -> list[str]:
    """Return a mart's column names in the lowercase form used within the library."""
    return [name.lower() for name in _header(mart)]


def revenue_column(df: DataFrame) -> str:
    """Return the name of the revenue column in a mart or extract."""
    (name,) = {"revenue", "total_revenue", "monetary"}.intersection(df.columns)
    return name


class SnapshotError(Exception):
    """Raised when a snapshot is missing, is incomplete or does not match its schema."""


@dataclass(frozen=True)
class SnapshotFolder:
    """A folder of ``<mart>_<yyyymmdd>.csv`` exports.

    A status file per run date records whether its four exports form a consistent snapshot.
    Only snapshots marked complete are visible to readers.
    """

    spark: SparkSession
    path: str

    @staticmethod
    def file_name(mart: str, run_date: date) -> str:
        return f"{mart}_{run_date:%Y%m%d}.csv"

    def write(self, marts: Marts, run_date: date) -> None:
        """Write a complete snapshot: :meth:`begin`, four exports and :meth:`complete`."""
        self.begin(run_date)
        for mart, df in marts._asdict().items():
            self.export(mart, df, run_date)
        self.complete(run_date, report={})

    def begin(self, run_date: date) -> None:
        """Mark the snapshot incomplete so readers skip it while its exports are overwritten."""
        self._write_status(run_date, {"complete": False})

    def export(self, mart: str, df: DataFrame, run_date: date) -> dict:
        """Export one mart, overwriting any existing export for the same date.

        Returns the ``n_rows``, ``n_cols`` and ``revenue_sum`` metrics, collected during the write.
        Marts with more than ``MOST_PLAIN_ROWS`` rows are written as ``.csv.gz`` part files.
        """
        df = df.select(*mart_columns(mart))
        observation = Observation()
        revenue_sum = money_sum(revenue_column(df)).alias("revenue_sum")
        observed_df = df.observe(observation, F.count("*").alias("n_rows"), revenue_sum)
        writer = observed_df.toDF(*_header(mart)).write
        writer = writer.options(**_CSV_OPTIONS, maxRecordsPerFile=ROWS_PER_FILE)
        if df.count() > MOST_PLAIN_ROWS:
            writer = writer.options(**_GZIP_OPTIONS)
        HadoopFiles(self.spark).publish(
            f"{self.path}/{self.file_name(mart, run_date)}", writer.csv
        )
        return {"n_cols": len(df.columns), **observation.get}

    def complete(self, run_date: date, report: dict) -> None:
        """Mark the snapshot complete and save the run report in its status file."""
        self._write_status(run_date, {"complete": True, **report})

    def status(self, run_date: date) -> dict:
        """Return the snapshot's ``complete`` flag and, if it is complete, its run report."""
        fs = HadoopFiles(self.spark)
        path = self._status_path(run_date)
        return (
            json.loads(fs.read_text(path)) if fs.exists(path) else {"complete": False}
        )

    def exports(self) -> list[tuple[date, str]]:
        """List the run date and mart of every export, including incomplete ones, oldest first."""
        fs = HadoopFiles(self.spark)
        return sorted(
            (datetime.strptime(path.rpartition("_")[2], "%Y%m%d.csv").date(), mart)
            for mart in Marts._fields
            for path in fs.glob(self.path, f"{mart}_{'[0-9]' * 8}.csv")
        )

    def latest_complete(self) -> date | None:
        run_dates_desc = sorted(
            {run_date for run_date, _ in self.exports()}, reverse=True
        )
        return next(
            (day for day in run_dates_desc if self.status(day)["complete"]), None
        )

    def read_export(self, mart: str, run_date: date) -> DataFrame:
        """Read one export with its schema. A mismatched header or malformed value fails the scan.

        CSV does not distinguish empty strings from nulls, so both are read as null.
        """
        path = f"{self.path}/{self.file_name(mart, run_date)}"
        if not HadoopFiles(self.spark).exists(path):
            raise SnapshotError(f"{path} does not exist")
        options = {"multiLine": True, "enforceSchema": False, "mode": "FAILFAST"}
        reader = self.spark.read.schema(SNAPSHOT_SCHEMAS[mart]).options(
            **_CSV_OPTIONS, **options
        )
        return reader.csv(literal_path(path)).toDF(*mart_columns(mart))

    def read(self, run_date: date | None = None) -> Marts:
        """Read all four marts from a complete snapshot, defaulting to the latest."""
        run_date = run_date or self.latest_complete()
        if run_date is None or not self.status(run_date)["complete"]:
            raise SnapshotError(
                f"{self.path} has no complete snapshot of {run_date or 'any date'}"
            )
        return Marts(*(self.read_export(mart, run_date) for mart in Marts._fields))

    def _status_path(self, run_date: date) -> str:
        return f"{self.path}/_status/{run_date:%Y%m%d}.json"

    def _write_status(self, run_date: date, status: dict) -> None:
        status_json = json.dumps(status, indent=2, default=str)
        HadoopFiles(self.spark).write_text(self._status_path(run_date), status_json)
