"""Test the refresh job, its snapshots, the stored extracts and the CLI."""

import csv
import shutil
from datetime import date
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from tests.odd_shop import EDGE_CASE_STRINGS
from tests.shops import build_tables, values, write_tables
from tillbook.cli import main
from tillbook.sources.snapshots import SnapshotFolder
from tillbook.sources.tables import read_shop

FIRST_RUN = date(2024, 7, 1)
SECOND_RUN = date(2024, 8, 1)


@pytest.fixture(scope="module")
def source(tmp_path_factory):
    sales = [
        {
            "customer_id": n,
            "customer_name": text,
            "product_id": text,
            "order_id": text,
            "brand": "",
        }
        for n, text in enumerate(EDGE_CASE_STRINGS)
    ]
    return write_tables(
        tmp_path_factory.mktemp("source"), build_tables([*sales, {"quantity": 0}])
    )


@pytest.fixture(scope="module")
def first_snapshot(spark, source, tmp_path_factory):
    path = tmp_path_factory.mktemp("first") / "not yet made"
    date_args = ["--run-date", str(FIRST_RUN), "--recency-date", "2024-06-11"]
    main(["refresh", "--source", source, "--output", str(path), *date_args])
    return path


@pytest.fixture
def snapshots(spark, first_snapshot, tmp_path):
    """Return a per-test copy of a folder containing one complete snapshot."""
    ignore_checksums = shutil.ignore_patterns("*.crc")
    copy_path = shutil.copytree(
        first_snapshot, tmp_path / "copy", ignore=ignore_checksums
    )
    return SnapshotFolder(spark, str(copy_path))


def list_part_files(snapshots, mart="*", run_date=FIRST_RUN):
    return sorted(
        Path(snapshots.path).glob(f"{snapshots.file_name(mart, run_date)}/part-*")
    )


def test_exports_are_readable_by_standard_csv_parser(snapshots):
    rows = []
    for path in list_part_files(snapshots, "rfm_segmentation"):
        with open(path, newline="", encoding="utf-8") as file:
            rows += csv.DictReader(file)
    assert list(rows[0])[-5:] == [
        "R_score",
        "F_score",
        "M_score",
        "RFM_score",
        "rfm_segment",
    ]
    assert sorted(row["customer_name"] for row in rows) == sorted(EDGE_CASE_STRINGS)
    assert {row["recency_days"] for row in rows} == {"10"}


def test_run_report_is_saved_with_snapshot(snapshots):
    report = snapshots.status(FIRST_RUN)
    n_customers = len(EDGE_CASE_STRINGS)
    assert report["cleaning"]["rows_before"] == n_customers + 1
    assert report["cleaning"]["rows_after"] == n_customers
    shapes = [(mart["n_rows"], mart["n_cols"]) for mart in report["marts"].values()]
    # The product mart is built from uncleaned data, so it includes the invalid line item's product.
    assert shapes == [
        (n_customers, 36),
        (n_customers, 15),
        (n_customers, 11),
        (n_customers + 1, 9),
    ]
    assert sum(report["labels"].values()) == 2 * n_customers
    assert report["summary"]["total_revenue"] == f"{10 * n_customers}.00"


def test_cli_runs_job_with_slicer_and_writes_output(spark, source, folder, capsys):
    options = ["--source", source, "--output", folder, "--years", "2024", "2025"]
    main(["run", "profit_matrix", *options, "--slice", "order_year=2024"])
    assert "profit_2025" in capsys.readouterr().out
    output_df = spark.read.parquet(f"{folder}/profit_matrix")
    assert values(output_df, "profit_2024", "profit_2025") == [
        (10 * len(EDGE_CASE_STRINGS), None)
    ]


@pytest.mark.parametrize(
    ("arguments", "complaint"),
    [
        (["profits"], "no job named"),
        (["sales_fact", "--slice", "region=Coast"], "does not take slicers"),
        (["profit_matrix", "--slice", "colour=red"], "COLUMN=VALUE"),
    ],
)
def test_cli_reports_invalid_arguments(arguments, complaint, capsys):
    with pytest.raises(SystemExit):
        main(["run", *arguments, "--source", "unused"])
    assert complaint in capsys.readouterr().err


def test_cli_lists_jobs_with_descriptions(capsys):
    main(["list"])
    assert "clv_tiers                  Place every buyer" in capsys.readouterr().out
