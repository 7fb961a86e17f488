"""Running totals, lag/lead and as-of joins that scale to heavily skewed groups.

A standard window sorts an entire group in one task, which fails on hot keys such as a pooled plan
or a major currency. This module samples the input to detect large groups and range-partition them
into slices. Windows run per slice, and values that cross slice boundaries come from a table with
one summary row per slice. Boundaries use the full sort key, so rows with equal timestamps can also
be split. They are materialized once, so a retried task assigns every row to the same slice.

Boundaries and summaries are broadcast. Both have one row per slice, bounded by ``MAX_SLICES``.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from floodmark.functions.columns import coalesce_zero, present
from floodmark.operators.keyed import join_dimension
from floodmark.session import cached, shuffle_partitions
from floodmark.storage.scratch import WriteResult, materialize

# Spark config key and default for the minimum target number of rows per slice.
SLICE_ROWS_SETTING = "spark.floodmark.sliceRows"
DEFAULT_SLICE_ROWS = 20_000
# Approximate limits on the slice count; larger inputs produce larger slices instead.
SLICES_PER_PARTITION = 8
MAX_SLICES = 16_384
SAMPLES_PER_SLICE = 20


@dataclass(frozen=True)
class Scan:
    """An order-dependent calculation, split into within-slice and cross-slice parts.

    within: computes the value within one slice, given the window over its rows.
    summary: aggregates a slice into its summary value, given each row's sort key.
    across: computes the value carried into a slice, given the summaries and their window.
    combine: merges the within-slice and cross-slice values into the final result.
    """

    within: Callable[[WindowSpec], Column]
    summary: Callable[[Column], Column]
    across: Callable[[Column, WindowSpec], Column]
    combine: Callable[[Column, Column], Column] = F.coalesce


def running_total(value: Column) -> Scan:
    """Return a scan for the cumulative sum of a non-null ``value``, including the current row."""
    return Scan(
        within=lambda window: F.sum(value).over(
            _cumulative_window(window, Window.currentRow)
        ),
        summary=lambda _: F.sum(value),
        across=lambda totals, window: F.sum(totals).over(
            _cumulative_window(window, -1)
        ),
        combine=lambda slice_total, prior_total: slice_total
        + coalesce_zero(prior_total),
    )


def last_non_null(value: Column) -> Scan:
    """Return a scan for the last non-null ``value`` at or before each row (forward fill)."""
    return Scan(
        within=lambda window: F.last(value, ignorenulls=True).over(
            _cumulative_window(window, Window.currentRow)
        ),
        summary=lambda sort_key: F.max_by(value, F.when(value.isNotNull(), sort_key)),
        across=lambda values, window: F.last(values, ignorenulls=True).over(
            _cumulative_window(window, -1)
        ),
    )


def previous_row(*columns: str) -> Scan:
    """Return a scan for the previous row's ``columns`` as a struct; null for a group's first row."""
    return Scan(
        within=lambda window: F.lag(F.struct(*columns)).over(window),
        summary=lambda sort_key: F.max_by(F.struct(*columns), sort_key),
        across=lambda last_rows, window: F.lag(last_rows).over(window),
    )


def next_row(*columns: str) -> Scan:
    """Return a scan for the next row's ``columns`` as a struct; null for a group's last row."""
    return Scan(
        within=lambda window: F.lead(F.struct(*columns)).over(window),
        summary=lambda sort_key: F.min_by(F.struct(*columns), sort_key),
        across=lambda first_rows, window: F.lead(first_rows).over(window),
    )


@dataclass(frozen=True)
class OrderedGroups:
    """Grouped rows, sorted ascending with nulls first. Null is a valid grouping key."""

    rows: DataFrame
    group: Sequence[str]
    order: Sequence[str]
    is_sliced: bool

    @classmethod
    def of(
        cls, df: DataFrame, group_cols: Sequence[str], order_cols: Sequence[str]
    ) -> "OrderedGroups":
        """Sample ``df`` and slice its large groups. ``order_cols`` must be unique within a group."""
        boundaries = _find_slice_boundaries(df, group_cols, order_cols)
        sliced = (
            df
            if boundaries is None
            else _assign_slices(df, group_cols, order_cols, boundaries)
        )
        return cls(sliced, group_cols, order_cols, is_sliced=boundaries is not None)

    def add(self, **scans: Scan) -> "OrderedGroups":
        """Add a column for each scan."""
        partition_cols = [*self.group, "_slice"] if self.is_sliced else self.group
        window = Window.partitionBy(*partition_cols).orderBy(*self.order)
        df = self.rows.withColumns(
            {name: scan.within(window) for name, scan in scans.items()}
        )
        if not self.is_sliced:
            return replace(self, rows=df)
        df = df.join(F.broadcast(self._across_slices(scans)), "_slice", "left")
        carryover = F.col("_received")
        values = {
            name: scan.combine(F.col(name), carryover[name])
            for name, scan in scans.items()
        }
        return replace(self, rows=df.withColumns(values).drop("_received"))

    def where(self, condition: Column) -> "OrderedGroups":
        """Filter rows. Later scans reuse the existing slices and their shuffle."""
        return replace(self, rows=self.rows.where(condition))

    def stored(self) -> "OrderedGroups":
        """Materialize sliced rows, since ``add`` reads them twice and would recompute their lineage."""
        return (
            replace(self, rows=materialize(self.rows, "sliced").rows)
            if self.is_sliced
            else self
        )

    def reorder(self, df: DataFrame, order_cols: Sequence[str]) -> "OrderedGroups":
        """Apply the same grouping and a new sort order to ``df``, derived one-to-one from ``frame()``."""
        if not self.is_sliced:
            return replace(self, rows=df, order=order_cols)
        return OrderedGroups.of(
            materialize(df, "reordered").rows, self.group, order_cols
        )

    def frame(self) -> DataFrame:
        return self.rows.drop("_first", "_slice")

    def _across_slices(self, scans: dict[str, Scan]) -> DataFrame:
        sort_key = F.struct(*self.order)
        summaries = [scan.summary(sort_key).alias(name) for name, scan in scans.items()]
        window = Window.partitionBy("_first").orderBy("_slice")
        carryover_cols = [
            scan.across(F.col(name), window).alias(name) for name, scan in scans.items()
        ]
        return (
            self.rows.where(present("_slice"))
            .groupBy("_slice")
            .agg(F.min("_first").alias("_first"), *summaries)
            .select("_slice", F.struct(*carryover_cols).alias("_received"))
        )


def as_of_join(
    df: DataFrame, states: DataFrame, *, on: str, time: str, tie_break: str, into: str
) -> DataFrame:
    """Join each row to its key's latest state at or before its time, as the struct column ``into``.

    Both sides must have the columns ``on``, ``time`` and ``tie_break``. Among states with equal
    times the greatest ``tie_break`` is used, and states with a null time sort first. Null join keys
    never match. The inputs are unioned and sorted, which avoids the fan-out of a range join.
    """
    state = F.struct(*states.columns).alias("_state")
    keyed_states = states.where(present(on)).select(on, time, tie_break, state)
    timeline = df.unionByName(keyed_states, allowMissingColumns=True)
    timeline = timeline.withColumn("_asks", F.col("_state").isNull())
    ordered = OrderedGroups.of(timeline, [on], [time, "_asks", tie_break])
    forward_filled = ordered.add(**{into: last_non_null(F.col("_state"))}).frame()
    return forward_filled.where("_asks").drop("_state", "_asks")


def _cumulative_window(window: WindowSpec, frame_end: int) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, frame_end)


def _find_slice_boundaries(
    df: DataFrame, group_cols: Sequence[str], order_cols: Sequence[str]
) -> WriteResult | None:
    """Return one boundary row per slice of each large group, or None if no group is large.

    ``number`` is the slice ID and ``position`` is its inclusive lower bound. A group's slice IDs
    are consecutive from ``first``, and the first slice also includes all rows below its bound.
    """
    spark = df.sparkSession
    rows_per_slice = int(spark.conf.get(SLICE_ROWS_SETTING, str(DEFAULT_SLICE_ROWS)))
    slice_limit = min(MAX_SLICES, SLICES_PER_PARTITION * shuffle_partitions(spark))
    stride = min(SAMPLES_PER_SLICE, rows_per_slice)
    sample = df.select(*group_cols, *order_cols).sample(stride / rows_per_slice, seed=1)
    with cached(sample):
        sample_size, max_group_size = (
            sample.groupBy(*group_cols)
            .count()
            .agg(F.sum("count"), F.max("count"))
            .first()
        )
        if not sample_size or max_group_size <= max(stride, sample_size / slice_limit):
            return None
        group_window = Window.partitionBy(*group_cols)
        ranked = sample.sample(
            min(1.0, stride * slice_limit / sample_size), seed=2
        ).select(
            F.struct(*group_cols).alias("group"),
            (F.row_number().over(group_window.orderBy(*order_cols)) - 1).alias("rank"),
            F.struct(*order_cols).alias("position"),
            F.count("*").over(group_window).alias("size"),
        )
        first_slice_id = F.col("number") - (F.col("cut.rank") / stride).cast("int")
        numbered = (
            ranked.where((F.col("size") > stride) & (F.col("rank") % stride == 0))
            .agg(
                F.sort_array(
                    F.collect_list(F.struct("group", "rank", "position"))
                ).alias("cuts")
            )
            .select(F.posexplode("cuts").alias("number", "cut"))
            .select(
                "number", first_slice_id.alias("first"), "cut.group", "cut.position"
            )
        )
        boundaries = materialize(
            numbered, "cuts", most_in_a_group=F.max(F.col("number") - F.col("first"))
        )
    return boundaries if boundaries.count else None


def _assign_slices(
    df: DataFrame,
    group_cols: Sequence[str],
    order_cols: Sequence[str],
    boundaries: WriteResult,
) -> DataFrame:
    """Add each row's slice ID (``_slice``) and its group's first slice ID (``_first``).

    Both are null for small groups. Uses a binary search in which every step probes the same
    broadcast table of boundaries.
    """
    first_slices = boundaries.rows.where("number = first").select(
        "group.*", F.col("first").alias("_first")
    )
    boundary_lookup = boundaries.rows.select(
        "number", F.struct("first", "position")
    ).toDF("_number", "_cut")
    meets_lower_bound = (F.col("_cut.first") == F.col("_first")) & (
        F.col("_cut.position") <= F.struct(*order_cols)
    )
    sliced = join_dimension(
        df, F.broadcast(first_slices), *group_cols, match_nulls=True
    )
    sliced = sliced.withColumn("_slice", F.col("_first"))
    for power in reversed(range(boundaries.measures["most_in_a_group"].bit_length())):
        sliced = (
            sliced.join(
                F.broadcast(boundary_lookup),
                F.col("_number") == F.col("_slice") + 2**power,
                "left",
            )
            .withColumn(
                "_slice",
                F.when(meets_lower_bound, F.col("_number")).otherwise(F.col("_slice")),
            )
            .drop("_number", "_cut")
        )
    return sliced
