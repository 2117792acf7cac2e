"""Business labels for age groups, customer lifetime value (CLV) tiers and RFM segments."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Age buckets: each excludes its lower edge and includes its upper edge.
AGE_EDGES = (0, 25, 35, 45, 60, 100)
AGE_GROUPS = ("18-25", "26-35", "36-45", "46-60", "60+")

# CLV tiers, ordered from the lowest quartile to the highest.
CLV_TIERS = ("Bronze", "Silver", "Gold", "Platinum")

# RFM segments mapped to the combined recency, frequency and monetary scores they cover.
RFM_SEGMENTS = {
    "Champions": (10, 11, 12),
    "Loyal Customers": (8, 9),
    "Potential Loyalists": (6, 7),
    "At Risk": (4, 5),
    "Lost Customers": (3,),
}


def age_group(
    age: Column, edges: Sequence[int] = AGE_EDGES, labels: Sequence[str] = AGE_GROUPS
) -> Column:
    """Return the bucket label for an age, or null if it is outside all buckets."""
    buckets = zip(edges[:-1], edges[1:], labels, strict=True)
    return F.coalesce(
        *(F.when((age > low) & (age <= high), label) for low, high, label in buckets)
    )


def clv_tier(quartile: Column) -> Column:
    """Return the tier label for a CLV quartile (1 to 4)."""
    return F.element_at(F.lit(list(CLV_TIERS)), quartile)


def rfm_label(score: Column) -> Column:
    """Return the segment label for a combined RFM score (3 to 12), or null for a null score."""
    labels = {
        rfm_score: label
        for label, scores in RFM_SEGMENTS.items()
        for rfm_score in scores
    }
    return F.map_from_arrays(F.lit(list(labels)), F.lit(list(labels.values())))[score]
