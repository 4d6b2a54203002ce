"""Cast transactions to a store's schema and report every field that fails validation.

Validated rows have `reasons`, a sorted, comma-separated list of failing fields, and `valid`, which
is true when that list is empty. A null field passes unless the profile requires it.
"""

from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardloom.functions import parsing
from cardloom.operators.messages import decode_messages
from cardloom.operators.projection import with_pushdown_barrier
from cardloom.schemas import FIELDS, PROFILE_A, REPAIRED_INTEGERS, SchemaProfile


class _Conversion(NamedTuple):
    """A field's typed `value`. Validation fails if it is null but the input (`offered`) is not."""

    value: Column
    offered: Column


def validate_fields(df: DataFrame, profile: SchemaProfile = PROFILE_A) -> DataFrame:
    """Convert the 22 string fields to the profile's types, and add `reasons` and `valid`."""
    conversions = {
        name: _parse_field(df[name], name, profile)
        for name, dtype in profile.types.items()
        if dtype != "string" or name in profile.max_lengths or name in REPAIRED_INTEGERS
    }
    return _apply_conversions(df, conversions, profile)


def validate_messages(
    messages: DataFrame, profile: SchemaProfile = PROFILE_A
) -> DataFrame:
    """Decode and validate messages. Any that is not a JSON object fails with reason 'payload'."""
    validated_df = validate_fields(decode_messages(messages), profile)
    validation_cols = {
        "reasons": F.expr("if(is_object, reasons, 'payload')"),
        "valid": F.expr("is_object AND valid"),
    }
    return validated_df.withColumns(validation_cols).drop("is_object")


def convert_profile(
    df: DataFrame, source_profile: SchemaProfile, target_profile: SchemaProfile
) -> DataFrame:
    """Validate and cast stored rows from one schema profile to another."""
    conversions = {}
    for name in FIELDS:
        source_col = df[name]
        target_type = target_profile.types[name]
        if name in target_profile.max_lengths:
            conversions[name] = _Conversion(
                _parse_code(source_col, target_profile.max_lengths[name]), source_col
            )
        elif (source_profile.types[name], target_type) == ("string", "bigint"):
            unpadded = F.when(~source_col.contains(" "), source_col)
            conversions[name] = _Conversion(
                parsing.parse_integer(unpadded, target_type), source_col
            )
        elif (
            source_profile.types[name] != target_type or name in target_profile.required
        ):
            conversions[name] = _Conversion(
                source_col.try_cast(target_type), source_col
            )
    return _apply_conversions(df, conversions, target_profile)


def split_rejects(validated_df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split validated rows into (valid, rejected) DataFrames."""
    return validated_df.filter("valid").drop("valid", "reasons"), validated_df.filter(
        "NOT valid"
    ).drop("valid")


def repair_integer_fields(df: DataFrame) -> DataFrame:
    """Repair the `cc_num` and `unix_time` strings as validation does, and add `<name>_status`.

    The status is 'exact' or 'changed' for a number, 'missing' for null or unparseable input (stored
    as null), and 'rejected' for infinities and numbers that overflow 64 bits.
    """
    columns = {}
    for name in REPAIRED_INTEGERS:
        number = parsing.parse_nearest_double(df[name])
        repaired = parsing.truncate_to_long(number)
        columns[name] = repaired
        columns[f"{name}_status"] = (
            F.when(F.isnull(number), "missing")
            .when(F.isnull(repaired), "rejected")
            .when(repaired.cast("string") == F.trim(df[name]), "exact")
            .otherwise("changed")
        )
    return df.withColumns(columns)


def _parse_field(text: Column, name: str, profile: SchemaProfile) -> _Conversion:
    dtype = profile.types[name]
    if name in REPAIRED_INTEGERS:
        number = parsing.parse_nearest_double(text)
        truncate = (
            parsing.truncate_to_digits
            if dtype == "string"
            else parsing.truncate_to_long
        )
        return _Conversion(truncate(number), offered=number)
    if name in profile.max_lengths:
        value = _parse_code(text, profile.max_lengths[name])
    elif dtype == "timestamp_ntz":
        value = parsing.parse_timestamp(text)
    elif dtype == "date":
        value = parsing.parse_date(text)
    elif dtype == "double":
        value = parsing.parse_double(text)
    elif dtype.startswith("decimal"):
        value = parsing.parse_decimal(text, dtype)
    else:
        value = parsing.parse_integer(text, dtype)
    return _Conversion(value, offered=text)


def _parse_code(text: Column, max_length: int) -> Column:
    code = F.rtrim(text)
    return F.when(F.length(code) <= max_length, code)


def _apply_conversions(
    df: DataFrame, conversions: Mapping[str, _Conversion], profile: SchemaProfile
) -> DataFrame:
    failures = []
    for name, (value, input_value) in sorted(conversions.items()):
        expects_value = (
            F.lit(True) if name in profile.required else F.isnotnull(input_value)
        )
        failures.append(F.when(F.isnull(value) & expects_value, name))
    # In one projection, subexpression elimination evaluates each repeated expression once, in its
    # own method. Across several, codegen would inline them into a method over the JVM size limit.
    values = {name: conversion.value for name, conversion in conversions.items()}
    reasons = F.concat_ws(",", *failures)
    validation_result = F.struct(
        reasons.alias("reasons"), (reasons == "").alias("valid")
    )
    validated_df = with_pushdown_barrier(
        df.withColumns({**values, "_verdict": validation_result}), "_verdict"
    )
    return validated_df.select(*df.columns, "_verdict.*")
