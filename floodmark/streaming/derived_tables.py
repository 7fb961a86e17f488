"""Sinks where a change event can revise earlier results: the fact table, balances and orphan alerts."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from floodmark.datasets import COMMIT_ORDER, TRANSACTION_COLUMNS
from floodmark.functions.columns import present
from floodmark.functions.money import is_balance_movement, signed_amount, total
from floodmark.operators.keyed import (
    latest_per_key,
    join_dimension,
    prune_to_batch_keys,
    filter_newer_records,
    upsert_rows,
    disable_broadcast_if_large,
    semi_join,
)
from floodmark.plans.marts.models import (
    find_owner_changes,
    cast_to_model_types,
    new_owners,
    with_owner,
)
from floodmark.plans.reports.balances import ACCOUNT_KEY
from floodmark.sources.exports import Exports
from floodmark.storage.scratch import WriteResult, materialize
from floodmark.storage.table import Table
from floodmark.storage.warehouse import Warehouse
from floodmark.streaming.feeds import replay, filter_by_feed


def _with_null_commit_columns(df: DataFrame) -> DataFrame:
    """Add null commit columns to initial snapshot rows, so any change event supersedes them."""
    null_value = F.lit(None)
    return df.withColumns(
        {
            "committed_at": null_value.cast("timestamp"),
            "change_id": null_value.cast("bigint"),
        }
    )


def _upsert_newer_writes(
    table: Table, changes: DataFrame, applied_version: int, batch: DataFrame
) -> tuple[DataFrame, DataFrame, int]:
    """Upsert the changes that are newer than the stored rows, scanning the table once.

    Return the rows at ``applied_version`` for keys that are in ``batch`` or have changed since that
    version, the current rows for the changed keys, and an upper bound on the row count of either.
    """
    pending = table.upserted_since(applied_version)
    keys = batch.select(*table.key).union(pending.select(*table.key))
    max_rows = keys.count()
    previous = materialize(
        prune_to_batch_keys(
            table.read(applied_version),
            disable_broadcast_if_large(keys, max_rows),
            *table.key
        ),
        "earlier",
    ).rows
    current = upsert_rows(
        disable_broadcast_if_large(previous, max_rows), pending, table.key
    )
    table.upsert(
        filter_newer_records(
            changes,
            disable_broadcast_if_large(current, max_rows),
            table.key,
            COMMIT_ORDER,
        )
    )
    return previous, table.upserted_since(applied_version), max_rows


class FactSink:
    """Maintain the fact table from both feeds, propagating plan owner changes to existing rows."""

    feeds = ("transaction_changes", "plan_changes")

    def __init__(self, warehouse: Warehouse):
        self.owners = warehouse.table("live_plan_owners", "plan_id")
        self.fact = warehouse.table("live_fct_transactions", "txn_id")

    def start_from(self, transactions: DataFrame, plans: DataFrame) -> "FactSink":
        """Initialize any missing tables from an export."""
        owners = _with_null_commit_columns(plans.select("plan_id", "customer_uid"))
        self.owners.fill_if_missing(owners)
        stored_owners = self.owners.read()
        fact = self._as_fact(
            _with_null_commit_columns(transactions),
            disable_broadcast_if_large(stored_owners, stored_owners.count()),
        )
        self.fact.fill_if_missing(fact, owners=self.owners.version())
        return self

    def apply(self, batch: DataFrame) -> None:
        """Update the owners table, then the fact table, whose commit records the owners version applied."""
        plan_changes = filter_by_feed(batch, "plan_changes").where(present("plan_id"))
        plan_changes = plan_changes.select("plan_id", "customer_uid", *COMMIT_ORDER)
        previous_owners, updated_owners, max_rows = _upsert_newer_writes(
            self.owners, plan_changes, self.fact.commit().notes["owners"], batch
        )

        txn_changes = filter_by_feed(batch, "transaction_changes").where(
            present("txn_id")
        )
        owner_changes = new_owners(
            previous_owners, disable_broadcast_if_large(updated_owners, max_rows)
        )
        fact = self._stored_rows(
            disable_broadcast_if_large(txn_changes, max_rows), owner_changes
        )
        owners = upsert_rows(
            disable_broadcast_if_large(previous_owners, max_rows),
            updated_owners,
            ["plan_id"],
        )
        newer_changes = filter_newer_records(
            txn_changes,
            disable_broadcast_if_large(fact, max_rows),
            ["txn_id"],
            COMMIT_ORDER,
        )
        incoming_rows = self._as_fact(
            newer_changes, disable_broadcast_if_large(owners, max_rows)
        )
        reassigned_rows = find_owner_changes(fact, owner_changes)
        updates = latest_per_key(
            incoming_rows.unionByName(reassigned_rows), ["txn_id"], COMMIT_ORDER
        )
        self.fact.upsert(updates, owners=self.owners.version())

    def read(self) -> DataFrame:
        return self.fact.read().drop(*COMMIT_ORDER)

    def _stored_rows(
        self, txn_changes: DataFrame, owner_changes: WriteResult
    ) -> DataFrame:
        """Return a superset of the fact rows that may supersede a change or need a new owner, in one scan."""
        fact = self.fact.read()
        if not owner_changes.count:
            return fact
        changed_txns = txn_changes.select(
            "txn_id", F.lit(True).alias("is_written")
        ).distinct()
        reassigned_plans = disable_broadcast_if_large(
            owner_changes.rows, owner_changes.count
        ).select("plan_id", F.lit(True).alias("is_moved"))
        # Any change supersedes an initial snapshot row, so those rows need not be shuffled for comparison.
        is_from_feed = present("committed_at") | present("change_id")
        candidates = join_dimension(fact, reassigned_plans, "plan_id").where(
            F.col("is_moved") | is_from_feed
        )
        affected_rows = join_dimension(candidates, changed_txns, "txn_id").where(
            "is_written OR is_moved"
        )
        return materialize(affected_rows.select(*fact.columns), "touched").rows

    @staticmethod
    def _as_fact(transactions: DataFrame, owners: DataFrame) -> DataFrame:
        typed_transactions = cast_to_model_types(
            transactions.select(*TRANSACTION_COLUMNS, *COMMIT_ORDER)
        )
        return with_owner(typed_transactions, owners)


class BalanceSink:
    """Maintain plan balances incrementally, reversing a transaction's previous contribution when it changes."""

    feeds = ("transaction_changes",)

    def __init__(self, warehouse: Warehouse):
        self.states = warehouse.table("live_contributions", "txn_id")
        self.balances = warehouse.table("live_plan_balances", *ACCOUNT_KEY)

    def start_from(self, transactions: DataFrame) -> "BalanceSink":
        """Initialize any missing tables from an export."""
        self.states.fill_if_missing(
            self._contributions(_with_null_commit_columns(transactions))
        )
        balances = self._summed(self._postings(self.states.read(), 1))
        self.balances.fill_if_missing(balances, states=self.states.version())
        return self

    def apply(self, batch: DataFrame) -> None:
        """Upsert newer transaction states, then apply all pending state changes to the balances.

        Each balances commit records the states version applied. After a failure between the two
        commits, the next batch catches up without double counting.
        """
        changes = self._contributions(
            filter_by_feed(batch, *self.feeds).where(present("txn_id"))
        )
        previous_states, updated_states, max_rows = _upsert_newer_writes(
            self.states, changes, self.balances.commit().notes["states"], changes
        )
        reversals = self._postings(
            semi_join(
                previous_states,
                disable_broadcast_if_large(updated_states, max_rows),
                ["txn_id"],
            ),
            -1,
        )
        deltas = materialize(
            self._summed(self._postings(updated_states, 1).union(reversals)), "postings"
        )
        affected_balances = semi_join(
            self.balances.read(),
            disable_broadcast_if_large(deltas.rows, deltas.count),
            ACCOUNT_KEY,
        )
        self.balances.upsert(
            self._summed(affected_balances.union(deltas.rows)),
            states=self.states.version(),
        )

    def read(self) -> DataFrame:
        return self.balances.read().where(F.col("movement_count") > 0)

    @staticmethod
    def _contributions(transactions: DataFrame) -> DataFrame:
        contribution = F.when(is_balance_movement(), signed_amount()).alias(
            "contribution"
        )
        return transactions.select("txn_id", *ACCOUNT_KEY, contribution, *COMMIT_ORDER)

    @staticmethod
    def _postings(states: DataFrame, sign: int) -> DataFrame:
        balance = (F.col("contribution") * sign).alias("balance")
        movements = states.where(present("contribution"))
        return movements.select(
            *ACCOUNT_KEY, F.lit(sign).alias("movement_count"), balance
        )

    @staticmethod
    def _summed(postings: DataFrame) -> DataFrame:
        movement_count = F.sum("movement_count").alias("movement_count")
        return postings.groupBy(*ACCOUNT_KEY).agg(
            movement_count, total("balance").alias("balance")
        )


class OrphanAlertSink:
    """Alert on transaction changes whose plan is not committed by the end of the grace period.

    An alert opens as soon as the change arrives, and closes if a late-arriving plan change was
    committed in time. The result therefore depends on commit time, not arrival order.
    """

    feeds = ("transaction_changes", "plan_changes")
    columns = ("change_id", "txn_id", "plan_id", "committed_at")

    def __init__(
        self, warehouse: Warehouse, grace_period: timedelta = timedelta(hours=1)
    ):
        self.grace = grace_period
        self.plans = warehouse.table("known_plans", "plan_id")
        self.alerts = warehouse.table("orphan_alerts", "change_id")

    def start_from(self, plans: DataFrame) -> "OrphanAlertSink":
        """Initialize any missing tables. Exported plans get a null ``known_since``, meaning always known."""
        null_known_since = F.lit(None).cast("timestamp").alias("known_since")
        self.plans.fill_if_missing(plans.select("plan_id", null_known_since))
        self.alerts.create_if_missing(
            "change_id bigint, txn_id string, plan_id string, committed_at timestamp, is_open boolean"
        )
        return self

    def apply(self, batch: DataFrame) -> None:
        batch_size = batch.count()
        plan_changes = filter_by_feed(batch, "plan_changes").where(present("plan_id"))
        first_commits = plan_changes.groupBy("plan_id").agg(
            F.min("committed_at").alias("committed_at")
        )
        referenced_plans = materialize(
            prune_to_batch_keys(
                self.plans.read(),
                disable_broadcast_if_large(batch, batch_size),
                "plan_id",
            ),
            "known-plans",
        )
        stored_plans = disable_broadcast_if_large(referenced_plans.rows, batch_size)
        new_first_commits = self._unknown_at(
            first_commits, F.col("committed_at"), stored_plans
        ).where("is_open")
        plan_updates = self.plans.stage(
            new_first_commits.select(
                "plan_id", F.col("committed_at").alias("known_since")
            )
        )
        self.plans.upsert(plan_updates)
        known_plans = disable_broadcast_if_large(
            upsert_rows(stored_plans, plan_updates.rows, ["plan_id"]), batch_size
        )

        txn_changes = filter_by_feed(batch, "transaction_changes").where(
            present("plan_id")
        )
        txn_changes = (
            txn_changes.select(*self.columns)
            .distinct()
            .withColumn("was_open", F.lit(False))
        )
        open_alerts = self.waiting_for(
            disable_broadcast_if_large(first_commits, batch_size)
        ).withColumn("was_open", F.lit(True))
        evaluated = self._unknown_at(
            txn_changes.union(open_alerts),
            F.col("committed_at") + self.grace,
            known_plans,
        )
        alert_updates = evaluated.where(F.col("is_open") != F.col("was_open"))
        self.alerts.upsert(alert_updates.select(*self.columns, "is_open"))

    def read(self) -> DataFrame:
        return self.alerts.read().where("is_open").select(*self.columns)

    def waiting_for(self, plans: DataFrame) -> DataFrame:
        """Return the open alerts for ``plans``, which must be distinct. Alerts may be heavily skewed to one plan."""
        return join_dimension(
            self.read(), plans.select("plan_id"), "plan_id", how="inner"
        )

    @staticmethod
    def _unknown_at(df: DataFrame, cutoff: Column, known_plans: DataFrame) -> DataFrame:
        """Add ``is_open``, true if the row's plan is missing from ``known_plans`` or first known after ``cutoff``."""
        plans = known_plans.withColumn("is_stored", F.lit(True))
        is_after_cutoff = F.coalesce(F.col("known_since") > cutoff, F.lit(False))
        return join_dimension(df, plans, "plan_id").withColumn(
            "is_open", F.isnull("is_stored") | is_after_cutoff
        )


def stream_maintain_fact(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Maintain a copy of the fact table from the transaction and plan feeds.

    Each record reflects its latest change in commit order, regardless of arrival order. Return the
    stored fact table.
    """
    exports = Exports(spark, data_dir)
    sink = FactSink(Warehouse(spark, warehouse_dir))
    return replay(exports, sink.start_from(exports.transactions(), exports.plans()))


def stream_plan_balances(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Maintain a running balance per plan and currency from the transaction feed.

    A change may correct, reassign or soft-delete an earlier transaction. Accounts with no remaining
    balance movements are excluded from the result.
    """
    exports = Exports(spark, data_dir)
    sink = BalanceSink(Warehouse(spark, warehouse_dir))
    return replay(exports, sink.start_from(exports.transactions()))


def stream_orphan_alerts(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Raise alerts for transaction changes that reference a missing or late plan.

    A plan is on time if it is in the export, or is committed at most an hour after the transaction
    change. Return the alerts that remain open.
    """
    exports = Exports(spark, data_dir)
    sink = OrphanAlertSink(Warehouse(spark, warehouse_dir))
    return replay(exports, sink.start_from(exports.plans()))
