"""Dataset definitions for the savings service: primary keys, update timestamps and schemas."""

from dataclasses import dataclass
from datetime import UTC, datetime

from floodmark.functions.payloads import Field


@dataclass(frozen=True)
class Dataset:
    """Load configuration for a source table, or for a document collection if ``documents`` is true."""

    name: str
    key: str
    stamp: str = "updated_at"
    documents: bool = False

    @property
    def raw_table(self) -> str:
        return f"staging_{self.name}"


USERS = Dataset("users", key="_id", stamp="last_updated_at", documents=True)
TRANSACTIONS = Dataset("savings_transaction", key="txn_id")
PLANS = Dataset("savings_plan", key="plan_id")
LOAD_ORDER = (USERS, TRANSACTIONS, PLANS)

# Source export time, used as the default run time and reporting date for jobs that read an export.
EXPORT_TIME = datetime(2025, 7, 1, tzinfo=UTC)
EXPORT_DATE = EXPORT_TIME.date()

# Sort keys that put change feed events in commit order.
COMMIT_ORDER = ("committed_at", "change_id")

# Modelled fields for each dataset, using the source data types.
USER_FIELDS = (
    Field("user_id", "string", stored_as="_id"),
    Field("uid", "string", stored_as="Uid"),
    Field("first_name", "string", stored_as="firstName"),
    Field("last_name", "string", stored_as="lastName"),
    Field("occupation", "string"),
    Field("state", "string"),
    Field("last_updated_at", "timestamp"),
)
PLAN_FIELDS = (
    Field("plan_id", "string"),
    Field("product_type", "string"),
    Field("customer_uid", "string"),
    Field("amount", "decimal(18,4)"),
    Field("frequency", "string"),
    Field("start_date", "date"),
    Field("end_date", "date"),
    Field("status", "string"),
    Field("created_at", "timestamp"),
    Field("updated_at", "timestamp"),
    Field("deleted_at", "timestamp"),
)
TRANSACTION_FIELDS = (
    Field("txn_id", "string"),
    Field("plan_id", "string"),
    Field("amount", "decimal(18,4)"),
    Field("currency", "string"),
    Field("side", "string"),
    Field("rate", "decimal(18,8)"),
    Field("txn_timestamp", "timestamp"),
    Field("updated_at", "timestamp"),
    Field("deleted_at", "timestamp"),
)

PLAN_COLUMNS = tuple(field.name for field in PLAN_FIELDS)
TRANSACTION_COLUMNS = tuple(field.name for field in TRANSACTION_FIELDS)
