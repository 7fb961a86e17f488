"""Checks for key and referential integrity constraints, which Parquet does not enforce."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from floodmark.functions.columns import coalesce_zero, present
from floodmark.operators.keyed import join_dimension


def find_key_violations(df: DataFrame, key_col: str) -> DataFrame:
    """Return one row per duplicate key, plus one row for null keys if there are any."""
    is_null = F.col("key_value").isNull()
    violation_type = F.when(is_null, "null_key").otherwise("repeated_key")
    return (
        df.groupBy(F.col(key_col).alias("key_value"))
        .agg(F.count("*").alias("row_count"))
        .where(is_null | (F.col("row_count") > 1))
        .select("key_value", violation_type.alias("problem"), "row_count")
    )


def find_orphan_rows(
    child_df: DataFrame, foreign_key: str, parent_keys_df: DataFrame
) -> DataFrame:
    """Return child rows whose non-null ``foreign_key`` has no match in the single-column ``parent_keys_df``."""
    distinct_keys_df = parent_keys_df.toDF(foreign_key).distinct()
    return join_dimension(
        child_df.where(present(foreign_key)),
        distinct_keys_df,
        foreign_key,
        how="left_anti",
    )


@dataclass(frozen=True)
class ColumnCheck:
    """Constraints on a column's values. ``among`` is a single-column DataFrame of allowed values."""

    name: str
    column: str
    not_null: bool = False
    unique: bool = False
    among: DataFrame | None = None

    def fails(self) -> Column:
        """Return whether a value fails the check, given its ``occurrences`` and ``allowed_by_*`` aggregates."""
        is_invalid = F.lit(self.unique) & (F.col("occurrences") > 1)
        if self.among is not None:
            is_invalid |= ~F.col(f"allowed_by_{self.name}")
        return F.when(F.col("value").isNull(), self.not_null).otherwise(is_invalid)


def run_checks(df: DataFrame, checks: Sequence[ColumnCheck]) -> DataFrame:
    """Return one row per check with its count of failing rows. All checks share a single scan and group-by."""
    columns = list(dict.fromkeys(check.column for check in checks))
    relationship_checks = [check for check in checks if check.among is not None]
    values_df = df.select(*(F.col(name).cast("string") for name in columns))
    values_df = values_df.unpivot([], columns, "column", "value").withColumn(
        "allowed_by", F.lit("")
    )
    for check in relationship_checks:
        allowed_value = F.col(check.among.columns[0]).cast("string")
        values_df = values_df.union(
            check.among.select(F.lit(check.column), allowed_value, F.lit(check.name))
        )

    allowed_by = F.col("allowed_by")
    value_counts_df = values_df.groupBy("column", "value").agg(
        F.count_if(allowed_by == "").alias("occurrences"),
        *(
            F.max(allowed_by == check.name).alias(f"allowed_by_{check.name}")
            for check in relationship_checks
        ),
    )

    def build_check_result(check: ColumnCheck) -> Column:
        occurrences = F.when(F.col("column") == check.column, F.col("occurrences"))
        return F.struct(
            F.lit(check.name).alias("test_name"),
            coalesce_zero(F.sum(occurrences)).alias("checked"),
            coalesce_zero(F.sum(F.when(check.fails(), occurrences))).alias("failures"),
        )

    results_df = value_counts_df.agg(
        F.array(*map(build_check_result, checks)).alias("outcomes")
    )
    return results_df.select(F.inline("outcomes")).withColumn(
        "passed", F.col("failures") == 0
    )
