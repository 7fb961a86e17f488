"""Sinks that record each change event exactly once: an archive, an enriched journal and hourly counts."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from floodmark.datasets import PLAN_COLUMNS, TRANSACTION_FIELDS
from floodmark.functions.columns import present
from floodmark.functions.money import is_live
from floodmark.functions.payloads import build_schema_ddl
from floodmark.operators.keyed import prune_to_batch_keys, disable_broadcast_if_large
from floodmark.plans.marts.build import MartBuilder, mart_table
from floodmark.plans.marts.models import (
    cast_to_model_types,
    to_model_fields,
    with_owner,
)
from floodmark.sources.exports import SCHEMAS, Exports
from floodmark.storage.archive import DailyArchive, commit_days
from floodmark.storage.warehouse import Warehouse
from floodmark.streaming.feeds import replay, filter_by_feed

LATE_AFTER = timedelta(hours=1)


class PlanArchiveSink:
    """Archive every plan change unmodified."""

    feeds = ("plan_changes",)

    def __init__(self, warehouse: Warehouse):
        path = f"{warehouse.path}/plan_change_archive"
        self.archive = DailyArchive(warehouse.spark, path, SCHEMAS["plan_changes"])

    def apply(self, batch: DataFrame) -> None:
        self.archive.append_new(filter_by_feed(batch, *self.feeds), commit_days(batch))

    def read(self) -> DataFrame:
        return self.archive.read().select(
            "change_id", "committed_at", "commit_day", *PLAN_COLUMNS
        )


class EnrichedTransactionSink:
    """Archive every transaction change with a non-null key.

    Changes are cast to the fact table's types and enriched with the owner from the plan dimension.
    """

    feeds = ("transaction_changes",)

    def __init__(self, warehouse: Warehouse):
        fields = to_model_fields(TRANSACTION_FIELDS)
        schema = f"change_id bigint, {build_schema_ddl(fields[:2])}, user_id string, {build_schema_ddl(fields[2:])}"
        self.archive = DailyArchive(
            warehouse.spark, f"{warehouse.path}/enriched_transactions", schema
        )
        self.plans = mart_table(warehouse, "dim_savings_plans")

    def apply(self, batch: DataFrame) -> None:
        changes = cast_to_model_types(
            filter_by_feed(batch, *self.feeds).where(present("txn_id"))
        )
        row_count = changes.count()
        plans = prune_to_batch_keys(
            self.plans.read(), disable_broadcast_if_large(changes, row_count), "plan_id"
        )
        self.archive.append_new(
            with_owner(
                changes.distinct(), disable_broadcast_if_large(plans, row_count)
            ),
            commit_days(changes),
        )

    def read(self) -> DataFrame:
        return self.archive.read().drop("commit_day")


class HourlyCountSink:
    """Count transaction changes per hour of event time (``updated_at``).

    Counts are stored by event hour and commit date. Each batch recomputes the affected dates from
    a deduplicated journal of changes, which prevents double counting.
    """

    feeds = ("transaction_changes",)
    kinds = ("deleted", "keyless", "late")

    def __init__(self, warehouse: Warehouse):
        flags_ddl = ", ".join(f"is_{kind} boolean" for kind in self.kinds)
        schema = f"change_id bigint, committed_at timestamp, hour_start timestamp, {flags_ddl}"
        self.journal = DailyArchive(
            warehouse.spark, f"{warehouse.path}/counted_writes", schema
        )
        self.counts = warehouse.table(
            "hourly_change_counts", "commit_day", "hour_start"
        )
        self.counts.create_if_missing(self._count(days=[]).schema)

    def apply(self, batch: DataFrame) -> None:
        changes = filter_by_feed(batch, *self.feeds).where(present("updated_at"))
        flagged_changes = changes.withColumns(
            {
                "hour_start": F.date_trunc("hour", "updated_at"),
                "is_deleted": ~is_live(),
                "is_keyless": F.col("txn_id").isNull(),
                "is_late": F.col("committed_at") > F.col("updated_at") + LATE_AFTER,
            }
        )
        days = commit_days(changes)
        self.journal.append_new(flagged_changes, days)
        self.counts.upsert(self._count(days))

    def read(self) -> DataFrame:
        count_columns = [f"{kind}_count" for kind in ("write", *self.kinds)]
        last_committed_at = F.max("last_committed_at").alias("last_committed_at")
        hourly_groups = self.counts.read().groupBy("hour_start")
        return hourly_groups.agg(
            *(F.sum(name).alias(name) for name in count_columns), last_committed_at
        )

    def _count(self, days: list[date]) -> DataFrame:
        hourly_groups = self.journal.read(days).groupBy(*self.counts.key)
        return hourly_groups.agg(
            F.count("*").alias("write_count"),
            *(F.count_if(f"is_{kind}").alias(f"{kind}_count") for kind in self.kinds),
            F.max("committed_at").alias("last_committed_at"),
        )


def stream_archive_changes(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Archive plan changes permanently, deduplicating redelivered events.

    The archive is append-only and partitioned by commit date. Return the full archive.
    """
    return replay(
        Exports(spark, data_dir), PlanArchiveSink(Warehouse(spark, warehouse_dir))
    )


def stream_enrich_transactions(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Archive every version of every transaction in the fact table's schema, including the owner.

    Owners come from the plan dimension, which is built first and is not updated by the stream.
    """
    exports = Exports(spark, data_dir)
    warehouse = Warehouse(spark, warehouse_dir)
    MartBuilder(warehouse, exports).build_plans()
    return replay(exports, EnrichedTransactionSink(warehouse))


def stream_hourly_change_counts(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Compute health metrics for the transaction feed in hourly event-time windows.

    Count distinct changes, and among them soft deletes, missing IDs and commits more than an hour
    late. Windows never close, so late events are still counted.
    """
    return replay(
        Exports(spark, data_dir), HourlyCountSink(Warehouse(spark, warehouse_dir))
    )
