"""Key-based deduplication, joins and upserts.

Single-column keys are assumed to be non-null and are compared with standard equality. Composite
keys, such as (plan, currency), are compared with null-safe equality.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from floodmark.functions.columns import all_of, present

# Maximum number of batch rows to broadcast in a join. This many UUIDs take about 7 MB.
MAX_BROADCAST_ROWS = 100_000


def disable_broadcast_if_large(df: DataFrame, row_count: int) -> DataFrame:
    """Add a sort-merge join hint to prevent broadcasting ``df`` if ``row_count`` exceeds ``MAX_BROADCAST_ROWS``.

    Spark estimates a join input's size from its compressed files and the fraction of columns read,
    so it can estimate millions of keys at a few megabytes and collect them all on the driver.
    """
    return df.hint("merge") if row_count > MAX_BROADCAST_ROWS else df


def latest_per_key(
    df: DataFrame, key_cols: Sequence[str], order_cols: Sequence[str]
) -> DataFrame:
    """Return the latest row per key, ordered by ``order_cols`` descending with nulls last.

    Spark optimizes the row number filter into a window group limit on both sides of the shuffle,
    so each task emits at most one row per key regardless of how many it reads.
    """
    window = Window.partitionBy(*key_cols).orderBy(
        *(F.desc(name) for name in order_cols)
    )
    ranked_df = df.withColumn("_rank", F.row_number().over(window))
    return ranked_df.where(F.col("_rank") == 1).drop("_rank")


def semi_join(
    left_df: DataFrame, right_df: DataFrame, key_cols: Sequence[str]
) -> DataFrame:
    """Return the rows of ``left_df`` whose key exists in ``right_df``."""
    return _filter_by_key(left_df, right_df, key_cols, "left_semi")


def anti_join(
    left_df: DataFrame, right_df: DataFrame, key_cols: Sequence[str]
) -> DataFrame:
    """Return the rows of ``left_df`` whose key does not exist in ``right_df``."""
    return _filter_by_key(left_df, right_df, key_cols, "left_anti")


def prune_to_batch_keys(
    table_df: DataFrame, batch_df: DataFrame, *key_cols: str
) -> DataFrame:
    """Filter a large table to the keys in a batch so that a later join does not shuffle the other rows."""
    return semi_join(table_df, batch_df.select(*key_cols).distinct(), key_cols)


def flag_existing_keys(
    df: DataFrame, table_df: DataFrame, key_col: str, into: str
) -> DataFrame:
    """Add a boolean column ``into`` flagging keys found in the much larger ``table_df``. Both need unique keys."""
    existing_keys_df = semi_join(table_df.select(key_col), df, [key_col]).withColumn(
        into, F.lit(True)
    )
    return join_dimension(df, existing_keys_df, key_col).withColumn(
        into, F.col(into).isNotNull()
    )


def upsert_rows(
    target_df: DataFrame,
    updates_df: DataFrame,
    key_cols: Sequence[str],
    replaced: DataFrame | None = None,
) -> DataFrame:
    """Upsert ``updates_df`` into ``target_df``, fully replacing matched rows and inserting the rest.

    ``replaced`` can supply the keys of ``updates_df`` when they are cheaper to compute separately.
    """
    unchanged_df = anti_join(
        target_df, updates_df if replaced is None else replaced, key_cols
    )
    return unchanged_df.unionByName(updates_df, allowMissingColumns=True)


def filter_newer_records(
    incoming_df: DataFrame,
    stored_df: DataFrame,
    key_cols: Sequence[str],
    order_cols: Sequence[str],
) -> DataFrame:
    """Return the latest incoming row per key, unless ``stored_df`` has one at least as recent by ``order_cols``.

    Only the key and ordering columns of ``stored_df`` are read, and only its rows that match an
    incoming key are sorted.
    """
    matched_df = prune_to_batch_keys(
        stored_df.select(*key_cols, *order_cols), incoming_df, *key_cols
    )
    combined_df = incoming_df.unionByName(
        matched_df.withColumn("_stored", F.lit(True)), allowMissingColumns=True
    )
    latest_df = latest_per_key(combined_df, key_cols, [*order_cols, "_stored"])
    return latest_df.where(F.isnull("_stored")).drop("_stored")


def join_dimension(
    df: DataFrame,
    dimension_df: DataFrame,
    *key_cols: str,
    how: str = "left",
    match_nulls: bool = False,
) -> DataFrame:
    """Join ``df``, which may be skewed, to ``dimension_df``, which must have one row per key.

    Adaptive query execution broadcasts the dimension if it is small at runtime, and otherwise splits
    skewed partitions. Splitting requires both sides to come directly from a shuffle, which is not
    the case for a dimension just aggregated by the join key. Null-safe equality partitions on
    different expressions, which forces a separate shuffle on each side.
    """
    if not match_nulls:
        dimension_df = dimension_df.where(present(*key_cols))
    value_cols = [name for name in dimension_df.columns if name not in key_cols]
    joined_df = df.join(
        dimension_df.select(*_aliased_key_columns(key_cols), *value_cols),
        _join_condition(key_cols, True),
        how,
    )
    return joined_df.drop(*map(_right_column_name, key_cols))


def _filter_by_key(
    left_df: DataFrame, right_df: DataFrame, key_cols: Sequence[str], how: str
) -> DataFrame:
    return left_df.join(
        right_df.select(*_aliased_key_columns(key_cols)),
        _join_condition(key_cols, len(key_cols) > 1),
        how,
    )


def _right_column_name(name: str) -> str:
    return f"_other_{name}"


def _aliased_key_columns(key_cols: Sequence[str]) -> list[Column]:
    return [F.col(name).alias(_right_column_name(name)) for name in key_cols]


def _join_condition(key_cols: Sequence[str], null_safe: bool) -> Column:
    column_pairs = [(F.col(name), F.col(_right_column_name(name))) for name in key_cols]
    return all_of(
        left.eqNullSafe(right) if null_safe else left == right
        for left, right in column_pairs
    )
