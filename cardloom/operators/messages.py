"""Serialize and deserialize transactions as JSON message payloads."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardloom.functions.formats import json_object, parse_json_envelope
from cardloom.operators.projection import with_pushdown_barrier, text_fields
from cardloom.schemas import FIELDS


def decode_messages(messages: DataFrame, fields: Sequence[str] = FIELDS) -> DataFrame:
    """Parse each `payload` into string columns and add an `is_object` flag.

    Fields match top-level JSON keys exactly; for duplicate keys the last value is used. All fields
    are null unless the payload is exactly one well-formed JSON object.
    """
    payload = F.col("payload")
    envelope = F.col("_parsed")
    parsed_df = with_pushdown_barrier(
        messages.withColumn("_parsed", parse_json_envelope(payload, fields)), "_parsed"
    )
    parsed_df = with_pushdown_barrier(
        parsed_df.withColumn("_parsed", json_object(payload, envelope, fields)),
        "_parsed",
    )
    return parsed_df.select(
        *messages.columns, F.isnotnull("_parsed").alias("is_object"), "_parsed.*"
    )


def encode_messages(df: DataFrame) -> DataFrame:
    """Add a `payload` with the 22 fields as a JSON object of strings and explicit nulls."""
    payload_struct = F.struct(*text_fields(df))
    return df.withColumn(
        "payload", F.to_json(payload_struct, {"ignoreNullFields": "false"})
    )
