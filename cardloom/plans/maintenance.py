"""Transaction store maintenance. Rewrites go to a new table and leave the source unchanged."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardloom.functions import measures, times
from cardloom.functions.times import Quarter
from cardloom.operators.dedup import find_keyless_duplicates
from cardloom.operators.totals import total_aggregates
from cardloom.plans.ingest import import_transactions
from cardloom.runtime.scratch import materialize
from cardloom.schemas import EVENT_TIME, TRANSACTION_KEY
from cardloom.sources.tables import FolderTable, Table


def read_quarter(table: FolderTable, label: str) -> DataFrame:
    """Read one calendar quarter using partition pruning. A malformed label raises ValueError."""
    return table.read().filter(F.col("event_quarter") == Quarter.parse(label).label)


def summarize_quarters(table: FolderTable) -> DataFrame:
    """Return each stored quarter's bounds and statistics. Null event times form a separate row."""
    quarter_stats = (
        table.read()
        .groupBy("event_quarter")
        .agg(
            *total_aggregates(["amt"]),
            F.min(EVENT_TIME).alias("first_event"),
            F.max(EVENT_TIME).alias("last_event"),
        )
    )
    quarter_index = times.parse_quarter("event_quarter")
    return quarter_stats.select(
        "event_quarter",
        times.quarter_start(quarter_index).alias("quarter_start"),
        times.quarter_end(quarter_index).alias("quarter_end"),
        "row_count",
        measures.total_amt(),
        "first_event",
        "last_event",
    )


def remove_keyless_duplicates(transactions: DataFrame, target: Table) -> DataFrame:
    """Copy transactions to `target` without keyless duplicates, and return those duplicates."""
    duplicates = materialize(find_keyless_duplicates(transactions))
    is_keyless = F.isnull(TRANSACTION_KEY)
    deduplicated = transactions.filter(is_keyless).join(
        duplicates.select("id"), "id", "left_anti"
    )
    import_transactions(
        transactions.filter(~is_keyless).unionByName(deduplicated), target, "cleanup"
    )
    return duplicates
