"""Table schemas, defined as mappings from column name to Spark SQL type."""

from collections.abc import Mapping
from dataclasses import dataclass, field

ColumnTypes = Mapping[str, str]

EVENT_TIME = "trans_date_trans_time"
TRANSACTION_KEY = "trans_num"
COORDINATES = ("lat", "long", "merch_lat", "merch_long")

# SQL predicate for the rows that can be included in a card's history.
HAS_CARD_AND_TIME = f"cc_num IS NOT NULL AND {EVENT_TIME} IS NOT NULL"

# Integer columns that spreadsheets tend to export in scientific notation.
REPAIRED_INTEGERS = ("cc_num", "unix_time")


def to_ddl(columns: ColumnTypes) -> str:
    return ", ".join(f"`{name}` {data_type}" for name, data_type in columns.items())


@dataclass(frozen=True)
class SchemaProfile:
    """Schema constraints of a transaction store: types, maximum lengths and required fields."""

    name: str
    types: ColumnTypes
    max_lengths: Mapping[str, int] = field(default_factory=dict)
    required: tuple[str, ...] = ()

    @property
    def columns(self) -> ColumnTypes:
        return {"id": "bigint", **self.types, "ingested_at": "timestamp_ntz"}


PROFILE_A = SchemaProfile(
    name="a",
    types={
        EVENT_TIME: "timestamp_ntz",
        "cc_num": "bigint",
        "merchant": "string",
        "category": "string",
        "amt": "decimal(10,2)",
        "first": "string",
        "last": "string",
        "gender": "string",
        "street": "string",
        "city": "string",
        "state": "string",
        "zip": "string",
        "lat": "decimal(9,6)",
        "long": "decimal(9,6)",
        "city_pop": "int",
        "job": "string",
        "dob": "date",
        TRANSACTION_KEY: "string",
        "unix_time": "bigint",
        "merch_lat": "decimal(9,6)",
        "merch_long": "decimal(9,6)",
        "is_fraud": "smallint",
    },
    max_lengths={"gender": 1, "state": 2},
)

PROFILE_B = SchemaProfile(
    name="b",
    types={
        **PROFILE_A.types,
        "cc_num": "string",
        "amt": "decimal(12,2)",
        **dict.fromkeys(COORDINATES, "double"),
    },
    required=(EVENT_TIME,),
)

PROFILES = {profile.name: profile for profile in (PROFILE_A, PROFILE_B)}

# The 22 transaction fields, as named in the source data.
FIELDS = tuple(PROFILE_A.types)


@dataclass(frozen=True)
class SnapshotKind:
    """Schema of a versioned feature table. A quarter label and run time identify each version."""

    label: str
    run_time: str
    groups: tuple[str, ...]
    measures: ColumnTypes
    written_at: str | None = None

    @property
    def served_columns(self) -> ColumnTypes:
        version_columns = {self.label: "string", self.run_time: "timestamp_ntz"}
        return {
            **version_columns,
            **dict.fromkeys(self.groups, "string"),
            **self.measures,
        }

    @property
    def columns(self) -> ColumnTypes:
        audit_columns = {self.written_at: "timestamp_ntz"} if self.written_at else {}
        return {"id": "bigint", **self.served_columns, **audit_columns}


CUMULATIVE = SnapshotKind(
    label="quarter_label",
    run_time="batch_run_ts",
    groups=("category", "state"),
    measures={
        "avg_amt": "decimal(10,4)",
        "total_transactions": "bigint",
        "fraud_count": "bigint",
        "fraud_rate": "decimal(6,4)",
        "avg_velocity_per_card": "decimal(8,2)",
    },
)

QUARTERLY = SnapshotKind(
    label="batch_quarter",
    run_time="run_timestamp",
    groups=("category",),
    measures={
        "avg_amt": "decimal(12,4)",
        "total_transactions": "bigint",
        "fraud_count": "bigint",
        "fraud_rate": "decimal(8,6)",
        "avg_city_pop": "decimal(12,2)",
    },
    written_at="created_at",
)

GROUP = CUMULATIVE.groups

MESSAGES: ColumnTypes = {
    "msg_partition": "bigint",
    "msg_offset": "bigint",
    "published_at": "timestamp_ntz",
    "payload": "string",
}
MESSAGE_POSITION = ("msg_partition", "msg_offset")
MESSAGE_ORDER = ("published_at", *MESSAGE_POSITION)

CSV_RECORDS: ColumnTypes = {
    "file_name": "string",
    "record_no": "bigint",
    "record_text": "string",
}
RECORD_ORDER = ("file_name", "record_no")
# Optional column that flags each file's first record, avoiding a separate search for headers.
IS_HEADER = "_is_header"

FEATURE_REQUESTS: ColumnTypes = {
    "request_id": "bigint",
    "requested_at": "timestamp_ntz",
    "quarter_arg": "string",
    "state_arg": "string",
    "limit_arg": "int",
}

# `source` is a file name or topic partition; `position` is the record number or offset within it.
QUARANTINE: ColumnTypes = {
    "source": "string",
    "position": "bigint",
    "payload": "string",
    "reasons": "string",
    "rejected_at": "timestamp_ntz",
}

LOAD_LEDGER: ColumnTypes = {
    "load_name": "string",
    "source": "string",
    "received": "bigint",
    "rejected": "bigint",
    "duplicate": "bigint",
    "inserted": "bigint",
    "inserted_amt": "decimal(20,2)",
    "last_position": "bigint",
}
