"""CLV tiers and RFM segments, based on exact quartiles across all customers.

The scoring functions scan their input twice, first to compute the quartiles, so stage the input
to avoid recomputing it.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.functions.labels import CLV_TIERS, RFM_SEGMENTS, clv_tier, rfm_label
from tillbook.operators.quantiles import with_quartiles
from tillbook.plans.customers import (
    RECENCY_DATE,
    customer_clv,
    compute_customer_totals,
    compute_lifetime_values,
    rfm_base,
)
from tillbook.sources.tables import Shop, read_shop
from tillbook.workspace import stage


def assign_tiers(
    clv: DataFrame, by: Sequence[str] = (), strict: bool = False
) -> DataFrame:
    """Add ``clv_tier`` to the CLV mart. Null CLV estimates and lifespans are filled with 0."""
    return _label_tiers(
        with_quartiles(_fill_null_clv_values(clv), _tier_key(), by, strict)
    )


def assign_segments(
    rfm: DataFrame, by: Sequence[str] = (), strict: bool = False
) -> DataFrame:
    """Add recency, frequency and monetary scores (1 to 4), their sum and the RFM segment."""
    return _label_segments(with_quartiles(rfm, _score_keys(), by, strict))


def score_customers(shop: Shop, as_of: date = RECENCY_DATE) -> DataFrame:
    """Build the CLV tier and RFM segment mart columns with one quartile search and no join."""
    customers = _fill_null_clv_values(
        compute_lifetime_values(compute_customer_totals(shop))
    ).withColumns(
        {
            "recency_days": F.datediff(F.lit(as_of), "last_order_date"),
            "frequency": F.col("total_orders"),
            "monetary": F.col("total_revenue"),
        }
    )
    quartiles = with_quartiles(stage(customers), _tier_key() | _score_keys())
    return _label_segments(_label_tiers(quartiles))


def _fill_null_clv_values(clv: DataFrame) -> DataFrame:
    return clv.fillna(0, ["clv_estimate", "customer_lifespan_days"])


def _tier_key() -> dict[str, Column]:
    return {"clv_tier": F.col("clv_estimate")}


def _score_keys() -> dict[str, Column]:
    """Return the sort key used to compute the quartiles of each RFM score.

    Most customers share a few frequency values, so frequency uses a composite key to break ties:
    higher spend ranks lower, then the older account (lower ``customer_id``).
    """
    monetary = F.col("monetary")
    frequency_sort_key = F.struct(
        "frequency",
        monetary.isNull().alias("unpriced"),
        (-monetary).alias("thrift"),
        "customer_id",
    )
    return {
        "r_score": F.col("recency_days"),
        "f_score": frequency_sort_key,
        "m_score": monetary,
    }


def _label_tiers(quartiles: DataFrame) -> DataFrame:
    return quartiles.withColumn("clv_tier", clv_tier(F.col("clv_tier")))


def _label_segments(quartiles: DataFrame) -> DataFrame:
    return (
        quartiles.withColumn("r_score", 5 - F.col("r_score"))
        .withColumn("rfm_score", F.col("r_score") + F.col("f_score") + F.col("m_score"))
        .withColumn("rfm_segment", rfm_label(F.col("rfm_score")))
    )


def count_labels(customers: DataFrame) -> DataFrame:
    """Count scored customers per tier and per segment, returning 0 for unused labels."""
    counts = [
        F.struct(
            F.lit(label_col).alias("label_kind"),
            F.lit(label).alias("label"),
            F.count_if(F.col(label_col) == label).alias("customers"),
        )
        for label_col, labels in (
            ("clv_tier", CLV_TIERS),
            ("rfm_segment", RFM_SEGMENTS),
        )
        for label in labels
    ]
    return customers.agg(F.array(*counts).alias("counts")).select(F.inline("counts"))


def clv_tiers(spark: SparkSession, source: str) -> DataFrame:
    """Assign each buyer to one of four tiers by lifetime value."""
    return assign_tiers(stage(customer_clv(spark, source)))


def rfm_segmentation(
    spark: SparkSession, source: str, as_of: date = RECENCY_DATE
) -> DataFrame:
    """Score each buyer on recency, frequency and monetary value, and assign an RFM segment."""
    return assign_segments(stage(rfm_base(spark, source, as_of)))


def label_counts(
    spark: SparkSession, source: str, as_of: date = RECENCY_DATE
) -> DataFrame:
    """Count the customers in each CLV tier and each RFM segment."""
    return count_labels(score_customers(read_shop(spark, source), as_of))
