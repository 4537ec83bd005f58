"""Schema definitions for all input tables."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field, replace


@dataclass(frozen=True, eq=False)
class SourceTable:
    """Definition of an input table.

    Attributes:
        name: file or directory name, without version suffix or extension.
        columns: mapping of column names to SQL types.
        optional: columns that are read as null when missing from the data.
        other_names: alternative table names used by exports.
        renamed: mapping of legacy to current column names, applied only when the current name is missing.
        infer_undeclared: whether to infer types for undeclared CSV columns, at the cost of an extra scan.
    """

    name: str
    columns: Mapping[str, str]
    optional: tuple[str, ...] = ()
    other_names: tuple[str, ...] = ()
    renamed: Mapping[str, str] = field(default_factory=dict)
    infer_undeclared: bool = False

    @property
    def required(self) -> set[str]:
        """The columns that must be present in the data."""
        return set(self.columns) - set(self.optional)

    @property
    def is_numbered(self) -> bool:
        """Whether the table has its own ``row_id``. False for ID-only tables that reference another table."""
        return "row_id" in self.columns and len(self.columns) > 1

    @property
    def schema(self) -> str:
        """The schema as a DDL string."""
        return ", ".join(
            f"{name} {sql_type}" for name, sql_type in self.columns.items()
        )


PLAY_COUNTS = ("num_25", "num_50", "num_75", "num_985", "num_100", "num_unq")
USAGE_MEASURES = (*PLAY_COUNTS, "total_secs")

USER_LOGS = SourceTable(
    "user_logs",
    {
        "msno": "string",
        "log_date": "int",
        **dict.fromkeys(PLAY_COUNTS, "int"),
        "total_secs": "double",
        "loaded_at": "timestamp",
    },
    optional=("loaded_at",),
    renamed={"date": "log_date", "num_uniq": "num_unq"},
)

# The logs have no IDs of their own; reading with this definition assigns row IDs in file order.
NUMBERED_USER_LOGS = replace(
    USER_LOGS, columns={"row_id": "bigint", **USER_LOGS.columns}
)
# A full, ordered log export from a legacy system. It is used instead of the logs, never unioned with them.
USER_LOG_EXPORT = replace(NUMBERED_USER_LOGS, name="user_log_export")

PAYMENTS = SourceTable(
    "payment_transactions",
    {
        "row_id": "bigint",
        "msno": "string",
        "payment_method_id": "string",
        "payment_plan_days": "string",
        "plan_list_price": "string",
        "actual_amount_paid": "string",
        "is_auto_renew": "string",
        "transaction_date": "int",
        "membership_expire_date": "int",
        "is_cancel": "string",
        "loaded_at": "timestamp",
    },
    optional=("loaded_at",),
    other_names=("transactions",),
)

MEMBERS = SourceTable(
    "members",
    {
        "row_id": "bigint",
        "msno": "string",
        "city": "string",
        "bd": "string",
        "gender": "string",
        "registered_via": "string",
        "registration_init_time": "int",
    },
    optional=("registration_init_time",),
)

CHURN_LABELS = SourceTable(
    "churn_labels",
    {"row_id": "bigint", "msno": "string", "is_churn": "int"},
    other_names=("train",),
)

LOG_FILES = SourceTable(
    "log_files",
    {
        "file_id": "bigint",
        "folder": "string",
        "file_name": "string",
        "csv_text": "string",
    },
)

CUSTOMERS = SourceTable(
    "telecom_customers",
    {
        "row_id": "bigint",
        "customer_id": "string",
        "gender": "string",
        "senior_citizen": "int",
        "partner": "string",
        "dependents": "string",
        "tenure": "int",
        "phone_service": "string",
        "multiple_lines": "string",
        "internet_service": "string",
        "online_security": "string",
        "online_backup": "string",
        "device_protection": "string",
        "tech_support": "string",
        "streaming_tv": "string",
        "streaming_movies": "string",
        "contract": "string",
        "paperless_billing": "string",
        "payment_method": "string",
        "monthly_charges": "double",
        "total_charges": "string",
        "churn": "string",
    },
    renamed={"is_churn": "churn"},
    infer_undeclared=True,
)

# Any table with one labelled row per customer. The remaining columns are IDs and features.
MODELLING_TABLE = SourceTable(
    "modelling_table",
    {"row_id": "bigint", "churn": "string"},
    other_names=("subscriber_features", "clean_customers"),
    renamed={"is_churn": "churn"},
    infer_undeclared=True,
)

HOLDOUT_ROWS = SourceTable("holdout_rows", {"row_id": "bigint"})

MODEL_SCORES = SourceTable(
    "model_scores",
    {
        "account_id": "bigint",
        "model_name": "string",
        "data_split": "string",
        "fold": "int",
        "scored_at": "timestamp",
        "gender": "string",
        "senior_citizen": "int",
        "contract": "string",
        "probability": "double",
        "outcome": "int",
    },
    optional=("fold", "scored_at", "gender", "senior_citizen", "contract"),
)

MODEL_VERSIONS = SourceTable(
    "model_versions",
    {
        "model_name": "string",
        "model_version": "string",
        "registered_at": "timestamp",
        "feature_columns": "array<string>",
        "intercept": "double",
        "numeric_terms": (
            "array<struct<feature:string,fill:double,center:double,spread:double,weight:double>>"
        ),
        "category_terms": "array<struct<feature:string,fill:string,category:string,weight:double>>",
        "slope": "double",
        "shift": "double",
        "promotions": "array<struct<stage:string,promoted_at:timestamp>>",
    },
)

REGISTRY_REQUESTS = SourceTable(
    "registry_requests",
    {
        "request_id": "bigint",
        "requested_at": "timestamp",
        "request_kind": "string",
        "model_name": "string",
        "model_version": "string",
        "stage": "string",
    },
)

SCORE_REQUESTS = SourceTable(
    "score_requests",
    {"request_id": "bigint", "received_at": "timestamp", "payload": "string"},
)

RUN_RECORDS = SourceTable(
    "run_records",
    {
        "record_id": "bigint",
        "run_id": "string",
        "parent_run_id": "string",
        "logged_at": "timestamp",
        "entry_kind": "string",
        "entry_key": "string",
        "entry_value": "string",
    },
)
