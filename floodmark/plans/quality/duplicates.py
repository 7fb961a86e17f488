"""Detect duplicates with distinct primary keys, which uniqueness checks and upserts cannot catch."""

from datetime import timedelta
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from floodmark.datasets import USERS
from floodmark.functions.columns import coalesce_zero, present
from floodmark.functions.money import is_live
from floodmark.functions.times import to_micros, micros_between
from floodmark.operators.components import connected_components, link_by_shared_values
from floodmark.operators.keyed import join_dimension
from floodmark.operators.ordered import OrderedGroups, previous_row
from floodmark.sources.exports import Exports
from floodmark.storage.scratch import materialize


def detect_double_postings(
    transactions: DataFrame, max_gap: timedelta = timedelta(minutes=1)
) -> DataFrame:
    """Return transactions at most ``max_gap`` after one with the same plan, amount, currency and side."""
    match_columns = ["plan_id", "amount", "currency", "side"]
    order_columns = ["txn_timestamp", "txn_id"]
    postings = transactions.where(
        is_live() & present("plan_id", "amount", "txn_timestamp")
    )
    with_previous = (
        OrderedGroups.of(postings, match_columns, order_columns)
        .add(before=previous_row(*order_columns))
        .frame()
    )
    return with_previous.select(
        "txn_id",
        F.col("before.txn_id").alias("previous_txn_id"),
        "plan_id",
        "amount",
        "currency",
        "txn_timestamp",
        micros_between("before.txn_timestamp", "txn_timestamp").alias("gap_micros"),
    ).where(F.col("gap_micros") <= to_micros(max_gap))


def group_duplicate_users(payloads: DataFrame) -> DataFrame:
    """Cluster users by shared identifiers and return each with its group's minimum ID and size."""

    def extract_trimmed(path: str) -> Column:
        return F.trim(F.get_json_object("data", path))

    identifiers = {
        "uid": extract_trimmed("$.Uid"),
        "email": F.translate(
            extract_trimmed("$.contact.email"), ascii_uppercase, ascii_lowercase
        ),
        "phone": extract_trimmed("$.contact.phone"),
    }
    users = payloads.withColumns(
        {"node": F.get_json_object("data", "$._id"), **identifiers}
    )
    users = materialize(users.select("node", *identifiers), "identifiers").rows
    identifier_values = users.unpivot(
        "node", list(identifiers), "field", "value"
    ).where(F.col("value") != "")
    components = connected_components(link_by_shared_values(identifier_values, "node"))

    non_root_counts = components.groupBy("root").count()
    users_with_root = users.join(components, "node", "left").withColumn(
        "root", F.coalesce("root", "node")
    )
    return join_dimension(users_with_root, non_root_counts, "root").select(
        F.col("node").alias("user_id"),
        F.col("root").alias("group_id"),
        (coalesce_zero("count") + 1).alias("group_size"),
    )


def find_double_postings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag non-deleted payments that duplicate another within a minute under a different ID.

    Payments are duplicates if plan, amount, currency and side match. In a sequence of duplicates,
    every payment except the first is returned with its predecessor.
    """
    return detect_double_postings(Exports(spark, data_dir).transactions())


def link_duplicate_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find user documents that likely belong to the same person.

    Documents are linked transitively by a matching business key, email or phone, ignoring
    surrounding spaces and email case. Each user is returned with the minimum ID and size of
    their group.
    """
    return group_duplicate_users(Exports(spark, data_dir).payloads(USERS))
