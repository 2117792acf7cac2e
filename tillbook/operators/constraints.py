"""Validate rows against a table's declared constraints and generate auto-increment ids."""

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.operators.frames import repartition_unless_skewed, union_all
from tillbook.operators.joins import flag_rare_matches
from tillbook.operators.ranges import with_global_row_number
from tillbook.schemas import Table
from tillbook.workspace import stage

PRIMARY_KEY = "primary_key"
FOREIGN_KEY = "foreign_key"


class Rule(NamedTuple):
    """A validation rule for one column, with the condition that is true for violating rows."""

    column: str
    name: str
    broken: Column


def build_value_rules(table: Table) -> list[Rule]:
    """Build the table's row-level validation rules. String comparisons are exact."""
    rules = []
    for field in table.fields:
        value = F.col(field.name)
        if field.required:
            rules.append(Rule(field.name, "not_null", value.isNull()))
        if field.allowed:
            rules.append(
                Rule(field.name, "allowed_values", ~value.isin(*field.allowed))
            )
        if field.max_length:
            rules.append(
                Rule(field.name, "max_length", F.length(value) > field.max_length)
            )
    return rules


def describe_violations(rules: Sequence[Rule]) -> Column:
    """Format a row's violations as text such as ``email: max_length``, or null if it has none."""
    reasons = (F.when(rule.broken, f"{rule.column}: {rule.name}") for rule in rules)
    return F.nullif(F.concat_ws("; ", *reasons), F.lit(""))


def validate_rows(
    df: DataFrame, table: Table, load_parent: Callable[[Table], DataFrame]
) -> DataFrame:
    """Add ``invalid`` (value and primary key violations) and ``orphaned`` (foreign key violations).

    ``load_parent`` returns a parent table's accepted rows. All rows that share a key are invalid.

    Violating values are found first, reading only the relevant column. Key columns compress so well
    that Spark would give a task more keys than fit in memory, so those partitions are sized by row
    count. Full rows are shuffled only if they may contain a violating value.
    """

    def flag_violations(
        df: DataFrame, violating_keys: DataFrame, column: str, flag_column: str
    ) -> DataFrame:
        return flag_rare_matches(
            df, stage(violating_keys.select(column)), column, flag_column
        )

    keys = repartition_unless_skewed(df.select(table.key).dropna(), table.key)
    duplicate_keys = _count_rows_per_value(keys, table.key).filter(F.col("_rows") > 1)
    flagged = flag_violations(df, duplicate_keys, table.key, "_shared")
    primary_key_rule = Rule(
        table.key, PRIMARY_KEY, F.col(table.key).isNull() | F.col("_shared")
    )

    foreign_key_rules = []
    for field in table.foreign_keys:
        flag_column = f"_dangling_{field.name}"
        orphaned_keys = _find_orphaned_keys(df, load_parent(field.parent), field.name)
        flagged = flag_violations(flagged, orphaned_keys, field.name, flag_column)
        foreign_key_rules.append(Rule(field.name, FOREIGN_KEY, F.col(flag_column)))
    return flagged.select(
        *table.columns,
        describe_violations([primary_key_rule, *build_value_rules(table)]).alias(
            "invalid"
        ),
        describe_violations(foreign_key_rules).alias("orphaned"),
    )


def count_violations(
    df: DataFrame, table: Table, load_parent: Callable[[Table], DataFrame]
) -> DataFrame:
    """Return one row per declared rule, with the number of violating rows in ``n``."""

    def build_result(column: str, rule: str, violation_count: Column) -> Column:
        return F.struct(
            F.lit(table.name).alias("table_name"),
            F.lit(column).alias("column_name"),
            F.lit(rule).alias("rule"),
            F.coalesce(violation_count, F.lit(0)).alias("n"),
        )

    def build_report(source_df: DataFrame, *results: Column) -> DataFrame:
        return source_df.agg(F.array(*results).alias("findings")).select(
            F.inline("findings")
        )

    value_results = [
        build_result(column, name, F.count_if(violated))
        for column, name, violated in build_value_rules(table)
    ]
    key_counts = _count_rows_per_value(df, table.key)
    invalid_keys = key_counts.filter(F.col(table.key).isNull() | (F.col("_rows") > 1))
    reports = [
        build_report(df, *value_results),
        build_report(
            invalid_keys, build_result(table.key, PRIMARY_KEY, F.sum("_rows"))
        ),
    ]
    for field in table.foreign_keys:
        # Pre-aggregate so each value is joined once, regardless of how many rows contain it.
        value_counts = _count_rows_per_value(df.dropna(subset=field.name), field.name)
        orphaned_keys = value_counts.join(
            load_parent(field.parent), field.name, "left_anti"
        )
        reports.append(
            build_report(
                orphaned_keys, build_result(field.name, FOREIGN_KEY, F.sum("_rows"))
            )
        )
    return union_all(reports)


def with_generated_ids(
    df: DataFrame, existing: DataFrame, key: str, order_by: Sequence[str]
) -> DataFrame:
    """Assign consecutive ``key`` values, starting one above the maximum in ``existing``."""
    max_id = existing.agg(F.max(key)).first()[0] or 0
    return with_global_row_number(df, order_by, key).withColumn(
        key, F.col(key) + max_id
    )


def _find_orphaned_keys(df: DataFrame, parent_df: DataFrame, column: str) -> DataFrame:
    """Return distinct non-null keys missing from ``parent_df``, sizing partitions by both inputs."""
    child_keys = df.select(column).dropna().withColumn("_known", F.lit(False))
    parent_keys = parent_df.select(column).withColumn("_known", F.lit(True))
    grouped_keys = repartition_unless_skewed(
        child_keys.union(parent_keys), column
    ).groupBy(column)
    return grouped_keys.agg(F.bool_or("_known").alias("_known")).filter(
        ~F.col("_known")
    )


def _count_rows_per_value(df: DataFrame, column: str) -> DataFrame:
    return df.groupBy(column).agg(F.count("*").alias("_rows"))
