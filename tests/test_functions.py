from datetime import date
from decimal import ROUND_HALF_UP, Decimal, localcontext

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tillbook.functions.dates import period_end
from tillbook.functions.labels import age_group, rfm_label
from tillbook.functions.money import growth_pct, money_ratio
from tillbook.functions.text import match_key, parse_strictly, strip, tidy_label


def apply(spark, func, schema, inputs):
    """Evaluate a column function on each input, given as a scalar or a tuple of arguments."""
    df = spark.createDataFrame(
        [v if isinstance(v, tuple) else (v,) for v in inputs], schema
    )
    return [row[0] for row in df.select(func(*map(F.col, df.columns))).collect()]


def test_labels_are_capitalised_after_every_non_letter(spark):
    inputs = [
        "t-shirts",
        "men's wear",
        "4k tv",
        "\tHOME office\xa0",
        "a  b",
        "Coast\n",
        " ",
        None,
    ]
    expected = [
        "T-Shirts",
        "Men'S Wear",
        "4K Tv",
        "Home Office",
        "A  B",
        "Coast",
        "",
        None,
    ]
    assert apply(spark, tidy_label, "text string", inputs) == expected


@settings(max_examples=10, deadline=None, derandomize=True)
@given(st.lists(st.text("abAB -'4\t\n\xa0\u2003éÉßǆжЖ名🌿_", max_size=12), min_size=50))
def test_tidy_label_matches_python_strip_and_title(spark, inputs):
    assert apply(spark, tidy_label, "text string", inputs) == [
        t.strip().title() for t in inputs
    ]


def test_long_strings_are_normalised_without_truncation(spark):
    long_text = "Word " * 50_000
    spaced_text = "a" + " " * 200_000 + "b"
    assert apply(spark, tidy_label, "text string", [long_text]) == [long_text.strip()]
    assert apply(spark, strip, "text string", [f" {spaced_text}\xa0"]) == [spaced_text]


def test_match_key_is_null_for_blank_strings(spark):
    assert apply(spark, match_key, "text string", [" Port\t", " ", ""]) == [
        "port",
        None,
        None,
    ]


def test_strict_parsing_rejects_values_that_cast_accepts(spark):
    def parse(data_type, inputs):
        return apply(
            spark, lambda text: parse_strictly(text, data_type), "text string", inputs
        )

    assert parse("int", ["007", "-3", " 4", "+4", "4\n", "2147483648"]) == [
        7,
        -3,
        *[None] * 4,
    ]
    assert parse("decimal(4,2)", ["0.1", "1e1", "0.125", "100"]) == [
        Decimal("0.1"),
        *[None] * 3,
    ]
    dates = parse("date", ["2024-02-29", "2023-02-29", "2024-2-1"])
    assert dates == [date(2024, 2, 29), None, None]


def test_money_ratio_avoids_double_rounding(spark):
    pairs = [
        ("123449996", "10000000"),
        ("12345", "1000"),
        ("-12345", "1000"),
        ("1", "0"),
    ]
    pairs = [tuple(map(Decimal, pair)) for pair in pairs]
    ratios = apply(spark, money_ratio, "a decimal(37,4), b decimal(37,4)", pairs)
    assert ratios == [Decimal("12.34"), Decimal("12.35"), Decimal("-12.35"), None]


amounts = st.decimals(-(10**13), 10**13, places=4)


@settings(max_examples=10, deadline=None, derandomize=True)
@given(st.lists(st.tuples(amounts, amounts.filter(bool)), min_size=30))
def test_money_ratio_matches_exact_arithmetic(spark, pairs):
    with localcontext(prec=80):
        expected = [(a / b).quantize(Decimal("0.01"), ROUND_HALF_UP) for a, b in pairs]
    assert (
        apply(spark, money_ratio, "a decimal(37,4), b decimal(37,4)", pairs) == expected
    )


def test_growth_pct_divides_by_signed_prior_value(spark):
    pairs = [(150, 100), (None, 50), (100, -50), (10, 0), (10, None)]
    assert apply(spark, growth_pct, "now int, was int", pairs) == [50, -100, -300, 0, 0]


def test_age_group_upper_bounds_are_inclusive(spark):
    groups = apply(spark, age_group, "age int", [0, 17, 25, 26, 60, 61, 100, 101, None])
    assert groups == [
        None,
        "18-25",
        "18-25",
        "26-35",
        "46-60",
        "60+",
        "60+",
        None,
        None,
    ]


def test_rfm_segment_lower_bounds_are_inclusive(spark):
    assert apply(spark, rfm_label, "score int", [3, 4, 5, 6, 8, 10, 12, None]) == [
        "Lost Customers",
        "At Risk",
        "At Risk",
        "Potential Loyalists",
        "Loyal Customers",
        "Champions",
        "Champions",
        None,
    ]


def test_period_end_handles_leap_year_february(spark):
    end_dates = apply(
        spark, lambda day: period_end(day, "month"), "day date", [date(2024, 2, 1)]
    )
    assert end_dates == [date(2024, 2, 29)]
