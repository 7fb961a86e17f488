"""Erase users from the raw tables and marts, retaining their financial records with the owner unlinked."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from floodmark.datasets import LOAD_ORDER, PLANS, USERS
from floodmark.functions.columns import union_with_label, present
from floodmark.functions.json_text import set_json_field
from floodmark.functions.payloads import Field, read_fields
from floodmark.operators.documents import identify_documents
from floodmark.operators.keyed import join_dimension, anti_join
from floodmark.plans.loading.loads import init_warehouse_from_exports
from floodmark.plans.marts.build import MART_KEYS, MartBuilder, StoredModels, mart_table
from floodmark.sources.exports import Exports
from floodmark.storage.files import delete_if_owned
from floodmark.storage.scratch import materialize
from floodmark.storage.warehouse import Warehouse

_OWNER = Field("owner", "string", stored_as="customer_uid")


@dataclass(frozen=True)
class ErasureResult:
    """The ``plan_id`` of each plan unlinked from its owner, and the stale folders still to be deleted.

    The library only deletes folders it wrote in the current run. Folders from earlier runs are listed.
    """

    unlinked_plans: DataFrame
    remaining_folders: list[str]


def erase(warehouse: Warehouse, user_ids: DataFrame) -> ErasureResult:
    """Delete the users in the single-column ``user_ids``, including rejected records, and rebuild the marts.

    A user's business key is nulled in the plans unless a remaining user shares it. Each table is updated
    atomically, and users is the last raw table updated, so a failed run can safely be retried.
    """
    users = warehouse.raw(USERS)
    plans = warehouse.raw(PLANS)
    keys_to_erase = (
        user_ids.toDF("record_key").distinct().withColumn("leaves", F.lit(True))
    )
    user_uids = read_fields(
        users.records(), [Field("owner", "string", "Uid")], "record_key"
    )
    owner_flags = (
        join_dimension(user_uids, keys_to_erase, "record_key")
        .groupBy("owner")
        .agg(F.every(present("leaves")).alias("erased"))
    )
    erased_owners = materialize(
        owner_flags.where(present("owner") & F.col("erased")), "erased-owners"
    )

    def flag_erased_owners(records: DataFrame) -> DataFrame:
        return join_dimension(
            read_fields(records, [_OWNER], *records.columns),
            erased_owners.rows,
            "owner",
        )

    unlinked_plans = materialize(
        flag_erased_owners(plans.records())
        .where("erased")
        .select("record_key")
        .toDF("plan_id"),
        "unlinked",
    )
    redacted_payload = set_json_field(
        F.col("data"), _OWNER.source, F.when(F.col("erased"), "null")
    )
    for table in (plans.table, plans.rejects):
        if erased_owners.count and table.exists():
            table.replace(
                flag_erased_owners(table.read())
                .withColumn("data", redacted_payload)
                .drop("owner", "erased")
            )
    if users.rejects.exists():
        rejects = users.rejects.read()
        keyed_rejects = identify_documents(
            rejects.withColumn("doc", F.col("data")), USERS
        )
        users.rejects.replace(
            anti_join(keyed_rejects, keys_to_erase, ["record_key"]).select(
                rejects.columns
            )
        )
    users.table.replace(anti_join(users.records(), keys_to_erase, ["record_key"]))
    MartBuilder(warehouse).build_all()

    delete_if_owned(warehouse.spark, erased_owners.path)
    marts = [mart_table(warehouse, name) for name in MART_KEYS]
    tables = [
        table
        for table in (users.table, users.rejects, plans.table, plans.rejects, *marts)
        if table.exists()
    ]
    stale_folders = [folder for table in tables for folder in table.unused_folders()]
    return ErasureResult(
        unlinked_plans.rows,
        [
            folder
            for folder in stale_folders
            if not delete_if_owned(warehouse.spark, folder)
        ],
    )


def erase_users(
    spark: SparkSession, data_dir: str, user_ids: DataFrame | None = None
) -> DataFrame:
    """Erase users from a copy of the warehouse, by default those no longer present in the source.

    Returns every remaining row of the three marts, with its business key and whether the erasure
    nulled that key. The users are purged from all files in the copy, including earlier table versions.
    """
    exports = Exports(spark, data_dir)
    warehouse = init_warehouse_from_exports(exports, LOAD_ORDER)
    MartBuilder(warehouse).build_all()
    if user_ids is None:
        source_keys = (
            identify_documents(exports.user_documents(), USERS)
            .select("record_key")
            .distinct()
        )
        user_ids = anti_join(
            warehouse.raw(USERS).records().select("record_key"),
            source_keys,
            ["record_key"],
        )
    unlinked_plans = erase(warehouse, user_ids).unlinked_plans.withColumn(
        "unlinked", F.lit(True)
    )

    def select_ownership(
        df: DataFrame, key_column: str, owner_column: str
    ) -> DataFrame:
        return join_dimension(df, unlinked_plans, "plan_id").select(
            key_column, owner_column, present("unlinked")
        )

    marts = StoredModels(warehouse)
    rows_by_model = {
        "dim_users": marts.users.select("user_id", "uid", F.lit(False)),
        "dim_savings_plans": select_ownership(marts.plans, "plan_id", "customer_uid"),
        "fct_transactions": select_ownership(marts.fact, "txn_id", "user_id"),
    }
    return union_with_label(
        "model",
        {
            name: mart.toDF("record_id", "uid", "unlinked")
            for name, mart in rows_by_model.items()
        },
    )
