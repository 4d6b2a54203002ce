"""Normalize validated transactions from any source to a common schema for loading.

An arrival has the 22 typed fields, `valid` and `reasons`, plus:
- `source` and `position`: the source file or topic partition, and the record number or offset,
- `arrival`: a struct that is unique per row and sorts in arrival order,
- `payload`: the raw input text, for rejected rows only.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardloom.functions.formats import ends_inside_quotes
from cardloom.operators.messages import encode_messages
from cardloom.operators.records import parse_records
from cardloom.operators.validation import (
    convert_profile,
    validate_fields,
    validate_messages,
)
from cardloom.schemas import (
    FIELDS,
    MESSAGE_ORDER,
    PROFILE_A,
    RECORD_ORDER,
    SchemaProfile,
)

# Rejection reason for a CSV record with an unclosed quote.
UNCLOSED_QUOTE_REASON = "unclosed_quote"


def from_messages(messages: DataFrame, profile: SchemaProfile = PROFILE_A) -> DataFrame:
    validated_df = validate_messages(messages, profile)
    return _to_arrivals(
        validated_df, F.col("msg_partition"), "msg_offset", MESSAGE_ORDER, "payload"
    )


def from_records(records: DataFrame, profile: SchemaProfile = PROFILE_A) -> DataFrame:
    reasons = F.when(
        ends_inside_quotes(F.col("record_text")), UNCLOSED_QUOTE_REASON
    ).otherwise(F.col("reasons"))
    validated_df = validate_fields(parse_records(records), profile).withColumn(
        "reasons", reasons
    )
    validated_df = validated_df.withColumn("valid", F.col("reasons") == "")
    return _to_arrivals(
        validated_df, F.col("file_name"), "record_no", RECORD_ORDER, "record_text"
    )


def from_store(
    df: DataFrame, source_profile: SchemaProfile, target_profile: SchemaProfile
) -> DataFrame:
    """Convert rows from another store to arrivals, using `id` as the arrival order."""
    validated_df = convert_profile(encode_messages(df), source_profile, target_profile)
    return _to_arrivals(
        validated_df, F.lit(f"profile_{source_profile.name}"), "id", ["id"], "payload"
    )


def _to_arrivals(
    validated_df: DataFrame,
    source: Column,
    position_col: str,
    order_by: Sequence[str],
    payload_col: str,
) -> DataFrame:
    return validated_df.select(
        source.cast("string").alias("source"),
        F.col(position_col).alias("position"),
        F.struct(*order_by).alias("arrival"),
        F.expr(f"if(valid, NULL, {payload_col}) AS payload"),
        "valid",
        "reasons",
        *FIELDS,
    )
