"""Reconstruct record history from an initial snapshot and a change feed."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from floodmark.datasets import COMMIT_ORDER
from floodmark.functions.columns import present
from floodmark.operators.keyed import latest_per_key, upsert_rows
from floodmark.operators.ordered import (
    OrderedGroups,
    next_row,
    previous_row,
    running_total,
)


def build_state_log(
    snapshot_df: DataFrame, changes_df: DataFrame, key_col: str
) -> DataFrame:
    """Union the snapshot with the deduplicated changes that have a key. Snapshot rows have null commit columns."""
    deduplicated_df = (
        changes_df.where(present(key_col))
        .select(*snapshot_df.columns, *COMMIT_ORDER)
        .distinct()
    )
    return deduplicated_df.unionByName(snapshot_df, allowMissingColumns=True)


def get_latest_states(
    snapshot_df: DataFrame, changes_df: DataFrame, key_col: str
) -> DataFrame:
    """Return the latest change per key, falling back to its snapshot row. Only the changes are sorted."""
    keyed_df = changes_df.where(present(key_col)).select(
        *snapshot_df.columns, *COMMIT_ORDER
    )
    latest_df = latest_per_key(keyed_df, [key_col], COMMIT_ORDER)
    return upsert_rows(
        snapshot_df, latest_df, [key_col], replaced=keyed_df.select(key_col).distinct()
    )


def detect_changes(
    states_df: DataFrame, key_col: str, tracked_cols: Sequence[str]
) -> OrderedGroups:
    """Keep each key's first state and any state whose ``tracked_cols`` differ from the previous one (``before``)."""
    ordered_states = OrderedGroups.of(states_df, [key_col], COMMIT_ORDER).add(
        before=previous_row(*tracked_cols)
    )
    return ordered_states.where(~F.col("before").eqNullSafe(F.struct(*tracked_cols)))


def build_scd2_history(
    states_df: DataFrame, key_col: str, tracked_cols: Sequence[str]
) -> DataFrame:
    """Build an SCD Type 2 table with one row per version, each valid until the next version starts."""
    versions = (
        detect_changes(states_df, key_col, tracked_cols)
        .stored()
        .add(version_no=running_total(F.lit(1)), successor=next_row("committed_at"))
    )
    return versions.frame().select(
        key_col,
        F.col("version_no").cast("int"),
        *(name for name in states_df.columns if name not in (key_col, *COMMIT_ORDER)),
        F.col("committed_at").alias("valid_from"),
        F.col("successor.committed_at").alias("valid_to"),
        F.col("successor").isNull().alias("is_current"),
    )
