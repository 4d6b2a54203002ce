"""Apply re-sent amounts and labels, which ingestion ignores, to a corrected copy of the store."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardloom.operators.features import build_cumulative_snapshot
from cardloom.plans.feature_runs import append_missing
from cardloom.plans.ingest import import_transactions
from cardloom.runtime.scratch import materialize
from cardloom.scaling.joins import join_dimension, join_null_safe
from cardloom.schemas import CUMULATIVE, GROUP
from cardloom.schemas import TRANSACTION_KEY as KEY
from cardloom.sources.tables import Table

WRITE_NAME = "corrections"

# Maps each field that a re-sent message can correct to the column that counts its changes.
_CHANGE_COUNT_COLUMNS = {"amt": "changed_amounts", "is_fraud": "changed_labels"}


def apply_corrections(
    transactions: DataFrame,
    incoming: DataFrame,
    target: Table,
    snapshots: Table,
    run_time: datetime,
) -> DataFrame:
    """Write the corrected store and its snapshot; return the snapshot with per-group change counts.

    Each field takes the latest non-null value among valid incoming records with the same
    transaction key. No rows are inserted or deleted, and the corrections are idempotent.
    """
    incoming_by_key = incoming.filter(f"valid AND {KEY} IS NOT NULL").groupBy(KEY)
    latest_values = [
        F.max_by(field, F.when(F.isnotnull(field), F.col("arrival"))).alias(
            f"new_{field}"
        )
        for field in _CHANGE_COUNT_COLUMNS
    ]
    joined = join_dimension(
        transactions, incoming_by_key.agg(*latest_values), [KEY], "left", sparse=True
    )
    corrected_values = {
        field: F.coalesce(f"new_{field}", field) for field in _CHANGE_COUNT_COLUMNS
    }
    import_transactions(joined.withColumns(corrected_values), target, WRITE_NAME)

    snapshot = materialize(build_cumulative_snapshot(target.read(), run_time))
    append_missing(snapshot, snapshots, CUMULATIVE)
    change_counts = [
        F.count_if(~F.equal_null(field, corrected_values[field])).alias(count_col)
        for field, count_col in _CHANGE_COUNT_COLUMNS.items()
    ]
    return join_null_safe(joined.groupBy(*GROUP).agg(*change_counts), snapshot, GROUP)
