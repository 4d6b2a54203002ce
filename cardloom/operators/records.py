"""Parse CSV records (file_name, record_no, record_text) using each file's own header.

Records are parsed in their existing partitions, so many tasks can process a large file in parallel.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardloom.functions.formats import (
    split_csv_record,
    unescape_csv_cells,
    ends_inside_quotes,
)
from cardloom.operators.projection import with_pushdown_barrier
from cardloom.operators.totals import select_row_per_key
from cardloom.scaling.joins import join_dimension
from cardloom.schemas import CSV_RECORDS, FIELDS, IS_HEADER


def parse_records(records: DataFrame, fields: Sequence[str] = FIELDS) -> DataFrame:
    """Parse each data record into raw string columns.

    Empty cells become ''. Fields missing from the header or from a short record are null.
    Unknown columns and extra cells are dropped.
    """
    headers = _extract_headers(records).select(
        "file_name", "header_no", _header_positions(F.lit(list(fields)))
    )
    field_exprs = [
        f"get(cells, slots[{index}]) AS `{name}`" for index, name in enumerate(fields)
    ]
    return _get_data_records(records, headers).selectExpr(*CSV_RECORDS, *field_exprs)


def encode_records(records: DataFrame) -> DataFrame:
    """Serialize each data record to `payload`, a JSON object of strings keyed by header name.

    A record with an unclosed quote becomes a JSON string instead, which consumers reject.
    """
    json_keys = F.array_distinct("names")
    headers = _extract_headers(records).select(
        "file_name",
        "header_no",
        json_keys.alias("members"),
        _header_positions(json_keys),
    )
    values = F.transform("slots", lambda index: F.get("cells", index))
    text = F.col("record_text")
    malformed_payload = F.when(
        ends_inside_quotes(text), F.to_json(text.cast("variant"))
    )
    payload = malformed_payload.otherwise(
        F.to_json(F.map_from_arrays("members", values))
    )
    return _get_data_records(records, headers).select(
        *CSV_RECORDS, payload.alias("payload")
    )


def _extract_headers(records: DataFrame) -> DataFrame:
    """Parse each file's first record as its header.

    Prefiltering by the header flag or an upper bound on `record_no` avoids sorting all the text.
    """
    if IS_HEADER in records.columns:
        candidates = records.filter(IS_HEADER)
    else:
        header_numbers = records.groupBy("file_name").agg(
            F.min("record_no").alias("header_no")
        )
        candidates = records.filter(
            F.col("record_no") <= header_numbers.agg(F.max("header_no")).scalar()
        )
    headers = select_row_per_key(candidates, ["file_name"], ["record_no"], F.min_by)
    return _with_cells(headers).selectExpr(
        "file_name", "record_no AS header_no", "cells AS names"
    )


def _header_positions(field_names: Column) -> Column:
    """Return each field's zero-based header index, using the last occurrence of duplicate names."""

    def find_last_index(name: Column) -> Column:
        reverse_position = F.array_position(F.reverse("names"), name)
        return F.when(
            reverse_position > 0, (F.size("names") - reverse_position).cast("int")
        )

    return F.transform(field_names, find_last_index).alias("slots")


def _get_data_records(records: DataFrame, headers: DataFrame) -> DataFrame:
    non_empty_df = records.filter("record_text <> ''")
    joined_df = join_dimension(
        non_empty_df, headers, ["file_name"], where=F.expr("record_no > header_no")
    )
    return _with_cells(joined_df)


def _with_cells(records: DataFrame) -> DataFrame:
    text = F.col("record_text")
    split_df = with_pushdown_barrier(
        records.withColumn("cells", split_csv_record(text)), "cells"
    )
    return split_df.withColumn("cells", unescape_csv_cells(text, F.col("cells")))
