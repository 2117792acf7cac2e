"""Test the generic operators against brute-force results on multi-partition data."""

import random
from collections import Counter
from datetime import date
from decimal import Decimal
from itertools import combinations

import pandas as pd
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tests.comparing import assert_same_rows
from tests.shops import values
from tillbook.operators.batches import compute_batch_boundaries, batch_number
from tillbook.operators.components import connected_components
from tillbook.operators.itemsets import find_frequent_pairs, find_frequent_itemsets
from tillbook.operators.periods import fill_missing_periods, prior_year
from tillbook.operators.quantiles import exact_quantiles, with_quartiles
from tillbook.operators.ranges import RANGE_COLUMN, RangeWindow, with_global_row_number
from tillbook.operators.top import summarize_top_names

pytestmark = pytest.mark.usefixtures("as_on_a_cluster")


def test_range_window_matches_native_window_and_splits_skewed_group(spark):
    rng = random.Random(0)
    skewed_groups = [None, None, "hot", "hot", "hot", "hot"]
    df = spark.createDataFrame(
        [
            (rng.choice([*skewed_groups, f"g{n % 9}"]), n, rng.choice([None, n]))
            for n in range(300)
        ],
        "grp string, position int, value int",
    )
    window = RangeWindow(["position"], by=["grp"])
    value = F.col("value")
    partitioned_df = window.split(df)
    assert (
        partitioned_df.where("grp = 'hot'").select(RANGE_COLUMN).distinct().count() > 1
    )

    native_window = Window.partitionBy("grp").orderBy("position")
    for subset_df in (partitioned_df, partitioned_df.where(F.col(RANGE_COLUMN) != 2)):
        actual_df = window.running_sums(subset_df, {"total": F.col("position")})
        actual_df = window.lead(window.lag(actual_df, "before", value), "after", value)
        expected_df = subset_df.withColumns(
            {
                "total": F.sum("position").over(native_window),
                "before": F.lag(value).over(native_window),
                "after": F.lead(value).over(native_window),
            }
        )
        assert_same_rows(actual_df, expected_df)


def test_global_row_number_is_consecutive_across_partitions(spark):
    ranked_df = with_global_row_number(
        spark.range(500).repartition(7), [-F.col("id")], "rank"
    )
    assert values(ranked_df, "rank", by="id") == list(range(500, 0, -1))


@pytest.mark.parametrize("size", [1, 2, 7, 400])
def test_exact_quantiles_match_pandas(spark, size):
    rng, bound = random.Random(size), 10**9
    rows = [
        (
            rng.choice([3, 3, rng.randint(-5, 40)]),
            rng.randint(-bound, bound),
            None,
            rng.randint(1, 4),
        )
        for _ in range(size)
    ]
    probabilities = {
        "tied": Decimal("0.5"),
        "wide": Decimal("0.99"),
        "blank": Decimal("0.5"),
    }
    schema = "tied int, wide int, blank int, n int"
    df = spark.createDataFrame([*rows, (None, None, None, 9)], schema)
    actual = exact_quantiles(df, probabilities, weight="n")

    expanded_pdf = pd.DataFrame([row for row in rows for _ in range(row[3])])
    assert float(actual["tied"]) == expanded_pdf[0].quantile(0.5)
    assert float(actual["wide"]) == pytest.approx(
        expanded_pdf[1].quantile(0.99), rel=1e-12
    )
    assert actual["blank"] is None


def test_quartiles_match_pandas_for_small_groups(spark):
    rng = random.Random(0)
    groups = {size: rng.sample(range(1000), size) for size in range(2, 14)}
    rows = [(size, value) for size, group in groups.items() for value in group]
    df = spark.createDataFrame(rows, "size int, value int")
    actual_df = with_quartiles(df, {"quartile": F.col("value")}, by=["size"])
    expected = [
        (size, value, quartile + 1)
        for size, group in groups.items()
        for value, quartile in zip(group, pd.qcut(group, 4, labels=False))
    ]
    assert values(actual_df, "size", "value", "quartile") == sorted(expected)


@pytest.mark.parametrize(
    ("numbers", "quartiles"),
    [
        ([None, 10, 20, 20, 20, 30, 40, 50, 60], [None, 1, 1, 1, 1, 3, 3, 4, 4]),
        ([1, 1, 1, 1, 1, 2, 3, 4], [1, 1, 1, 1, 1, 3, 4, 4]),
        ([None], [None]),
    ],
)
def test_equal_values_share_a_quartile(spark, numbers, quartiles):
    df = spark.createDataFrame([(number,) for number in numbers], "value int")
    assert (
        values(with_quartiles(df, {"q": F.col("value")}), "q", by="value") == quartiles
    )


def test_strict_quartiles_raise_only_on_duplicate_bin_edges(spark):
    def compute_quartiles(*numbers):
        df = spark.createDataFrame(zip(numbers), "value int")
        return values(with_quartiles(df, {"q": F.col("value")}, strict=True), "q")

    assert compute_quartiles(1, 2) == [1, 4]
    for numbers in ((1, 1, 1, 1, 1, 2, 3, 4), (1, 2, 3, 4, 4)):
        with pytest.raises(ValueError, match="coincide"):
            compute_quartiles(*numbers)


def test_top_names_aggregate_by_name_and_include_ties(spark):
    amounts = zip("aabcdefg", (30, 30, 50, 40, 30, 20, 20, 10))
    df = spark.createDataFrame(list(amounts), "name string, amount int")
    assert tuple(summarize_top_names(df, "name", F.col("amount"), 5, []).first()) == (
        220,
        6,
        "a",
        230,
    )


def test_gaps_are_filled_per_group_and_prior_year_maps_leap_day_to_feb_28(spark):
    df = spark.createDataFrame(
        [(None, date(2023, 2, 28), 10), ("b", date(2023, 2, 27), 5)],
        "grp string, period_start date, sold int",
    )
    daily_df = fill_missing_periods(
        df, ["grp"], "day", date(2023, 1, 1), date(2024, 12, 31)
    )
    assert values(daily_df.groupBy("grp").count(), "count") == [731, 731]

    prior_year_df = daily_df.withColumn("prior", prior_year("sold", ["grp"])).dropna(
        subset="prior"
    )
    assert values(prior_year_df, "grp", "period_start", "prior") == [
        (None, date(2024, 2, 28), 10),
        (None, date(2024, 2, 29), 10),
        ("b", date(2024, 2, 27), 5),
    ]


def test_connected_components_handle_long_chains_and_large_star_graphs(spark):
    chain = random.Random(0).sample(range(100, 300), 200)
    star = [(1000, leaf) for leaf in range(900, 1100)]
    edges = [*zip(chain, chain[1:]), *star, (1, 2), (2, 3), (3, 1), (2, 1), (5, 5)]
    actual = dict(
        connected_components(spark.createDataFrame(edges, "a long, b long")).collect()
    )
    components = [range(1, 4), range(100, 300), range(900, 1100)]
    assert actual == {node: nodes[0] for nodes in components for node in nodes[1:]}


@pytest.fixture(scope="module")
def baskets():
    rng = random.Random(0)
    sizes = [*rng.choices(range(1, 5), k=60), *rng.choices(range(5, 14), k=25), 20, 20]
    return [sorted(rng.sample("abcdefghijklmnopqrst", size)) for size in sizes]


def create_basket_items_df(spark, baskets):
    rows = [
        (basket_id, item) for basket_id, basket in enumerate(baskets) for item in basket
    ]
    return spark.createDataFrame(rows, "basket int, item string")


def count_frequent_itemsets(baskets, sizes, min_support):
    counts = Counter(
        itemset for b in baskets for size in sizes for itemset in combinations(b, size)
    )
    return {items: n for items, n in counts.items() if n >= min_support}


@pytest.mark.parametrize("least", [1, 3, 8, 12])
def test_frequent_pairs_are_exact_when_large_baskets_are_handled_separately(
    spark, baskets, least
):
    pairs = find_frequent_pairs(
        create_basket_items_df(spark, baskets), least, block_size=4
    ).collect()
    assert (
        {(a, b): support for a, b, support, *_ in pairs}
        == count_frequent_itemsets(baskets, [2], least)
        != {}
    )


def test_frequent_itemsets_are_exact(spark, baskets):
    actual = find_frequent_itemsets(
        create_basket_items_df(spark, baskets), 6, max_size=4, block_size=4
    ).collect()
    assert {tuple(items): n for items, n in actual} == count_frequent_itemsets(
        baskets, [2, 3, 4], 6
    )
    assert {len(items) for items, _ in actual} == {2, 3, 4}


def test_frequent_pairs_avoid_row_explosion_on_large_baskets(spark):
    # Self-joining these two baskets would produce ten billion pairs.
    large_baskets_df = spark.range(200_000).selectExpr(
        "id % 2 AS basket", "id div 2 AS item"
    )
    items_df = large_baskets_df.union(
        spark.createDataFrame([(2, 5), (2, 6)], large_baskets_df.schema)
    )
    assert [tuple(pair) for pair in find_frequent_pairs(items_df, 3).collect()] == [
        (5, 6, 3, 3, 3)
    ]


def test_batches_are_consecutive_and_cover_every_row(spark):
    positions = [None, *range(8), 2**53 + 1]
    df = spark.createDataFrame([(p,) for p in positions], "p long")
    position = F.col("p")
    boundaries = compute_batch_boundaries(df, position, 3)
    assert boundaries[-1] == 2**53 + 1
    batched_df = df.withColumn("batch", batch_number(position, boundaries))
    assert values(batched_df, "batch", by="p") == [0, 0, 0, 0, 1, 1, 1, 2, 2, 2]
