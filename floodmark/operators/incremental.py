"""High-watermark incremental loads that upsert into raw tables.

Loads are stateless. The watermark is derived from the raw table and each batch is applied in a
single commit, so a failed load can safely be rerun.
"""

from collections.abc import Callable
from dataclasses import dataclass
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from floodmark.datasets import Dataset
from floodmark.operators.batches import (
    build_document_batch,
    is_accepted,
    build_row_batch,
    stage_latest_records,
    get_change_timestamp,
)
from floodmark.operators.documents import (
    backfill_timestamps,
    inspect_documents,
    is_timestamp_missing,
)
from floodmark.operators.keyed import latest_per_key, anti_join
from floodmark.session import cached
from floodmark.storage.warehouse import Extent, RawTable

BatchValidator = Callable[[Dataset, DataFrame], None]


@dataclass(frozen=True)
class LoadOptions:
    """Options for an incremental load. By default, all records after the watermark are loaded.

    lookback: how far before the watermark to re-read, to pick up late-committed records.
    until: inclusive upper bound; later timestamps are deferred to the next run. On a live source,
        this prevents a concurrent write from advancing the watermark past a record the read missed.
    before_merge: called with each staged batch before it is merged; may raise to abort the load.
    """

    lookback: timedelta = timedelta(0)
    until: datetime | None = None
    before_merge: BatchValidator | None = None

    def selects(self, timestamp: Column, watermark: datetime) -> Column:
        """Return whether ``timestamp`` is in the load window. Bounds are literals to allow predicate pushdown."""
        is_after_start = timestamp > F.lit(watermark - self.lookback)
        return (
            is_after_start
            if self.until is None
            else is_after_start & (timestamp <= F.lit(self.until))
        )


@dataclass(frozen=True)
class LoadReport:
    """Summary of a load's changes to its raw table. ``merged`` counts distinct keys."""

    dataset: Dataset
    before: Extent
    after: Extent
    merged: int

    @property
    def inserted(self) -> int:
        return self.after.row_count - self.before.row_count

    @property
    def updated(self) -> int:
        return self.merged - self.inserted


def filter_incremental_rows(
    df: DataFrame,
    dataset: Dataset,
    watermark: datetime,
    options: LoadOptions = LoadOptions(),
) -> DataFrame:
    """Return the source rows that fall within the load window."""
    return df.where(options.selects(get_change_timestamp(df, dataset), watermark))


def load_table(
    raw_table: RawTable, source_df: DataFrame, options: LoadOptions = LoadOptions()
) -> LoadReport:
    """Upsert the rows of any keyed table whose timestamp is strictly after the watermark.

    Rows are deduplicated by key, keeping the latest. Timestamp ties are broken arbitrarily.
    """
    raw_table.create_if_missing()
    before = raw_table.extent()
    incremental_df = filter_incremental_rows(
        source_df, raw_table.dataset, before.watermark, options
    )
    return _merge(
        raw_table,
        before,
        build_row_batch(incremental_df, raw_table.dataset),
        options.before_merge,
    )


def load_documents(
    raw_table: RawTable,
    lines_df: DataFrame,
    run_time: datetime,
    options: LoadOptions = LoadOptions(),
) -> LoadReport:
    """Upsert the documents (``line_id``, ``doc``) whose timestamp is strictly after the watermark.

    A missing timestamp is backfilled with ``run_time``, but only if the document's ID is not yet in
    the raw table. Each document is therefore backfilled only once, without writing to the source.
    """
    raw_table.create_if_missing()
    before = raw_table.extent()
    documents_df = backfill_timestamps(
        inspect_documents(lines_df, raw_table.dataset), F.lit(run_time)
    )
    is_invalid = F.col("record_key").isNull() | F.col("stamp").isNull()
    candidates_df = documents_df.where(
        is_invalid | options.selects(F.col("stamp"), before.watermark)
    )
    with cached(build_document_batch(candidates_df, raw_table.dataset)) as batch_df:
        is_backfilled = is_accepted() & is_timestamp_missing()
        backfilled_df = latest_per_key(
            batch_df.where(is_backfilled), ["record_key"], ["position"]
        )
        first_seen_df = anti_join(backfilled_df, raw_table.records(), ["record_key"])
        return _merge(
            raw_table,
            before,
            batch_df.where(~is_backfilled).union(first_seen_df),
            options.before_merge,
        )


def merge_rows(raw_table: RawTable, changes_df: DataFrame) -> LoadReport:
    """Upsert a change feed of typed rows as one batch, without a watermark or version check."""
    raw_table.create_if_missing()
    batch_df = build_row_batch(
        changes_df, raw_table.dataset, from_feed=True, require_stamp=False
    )
    return _merge(raw_table, raw_table.extent(), batch_df)


def merge_documents(raw_table: RawTable, changes_df: DataFrame) -> LoadReport:
    """Upsert a change feed of documents as one batch, without a watermark, backfill or version check."""
    raw_table.create_if_missing()
    documents_df = inspect_documents(changes_df, raw_table.dataset)
    batch_df = build_document_batch(
        documents_df, raw_table.dataset, from_feed=True, require_stamp=False
    )
    return _merge(raw_table, raw_table.extent(), batch_df)


def _merge(
    raw_table: RawTable,
    before: Extent,
    batch_df: DataFrame,
    validator: BatchValidator | None = None,
) -> LoadReport:
    staged = stage_latest_records(raw_table, batch_df)
    if staged is None:
        return LoadReport(raw_table.dataset, before, before, merged=0)
    if validator:
        validator(raw_table.dataset, staged.rows)
    return LoadReport(raw_table.dataset, before, raw_table.merge(staged), staged.count)
