"""DuckDB SQL fragments shared by the `*_sql` modules. These are never executed by Spark."""

from cardloom.schemas import FIELDS, GROUP, PROFILE_A, REPAIRED_INTEGERS, SchemaProfile

FIELD_LIST = ", ".join(f'"{name}"' for name in FIELDS)
SERVED_COLUMN_LIST = """quarter_label, batch_run_ts, category, state, avg_amt, total_transactions,
    fraud_count, fraud_rate, avg_velocity_per_card"""
GROUP_ORDER = "category NULLS LAST, state NULLS LAST, id"
NEWEST_FIRST = f"batch_run_ts DESC, quarter_label, {GROUP_ORDER}"
EVENT_QUARTER = (
    "strftime(trans_date_trans_time, '%Y-Q') || quarter(trans_date_trans_time)"
)
IN_LAST_QUARTER = "trans_date_trans_time BETWEEN '2024-10-01' AND '2024-12-31 23:59:59'"

_NUMBER_PATTERN = r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?"
_DATE_PATTERN = r"(\d{4}-\d\d-\d\d|\d\d?/\d\d?/\d{4})"
_TIME_PATTERN = r"([ T]([01]?\d|2[0-3]):\d\d(:[0-5]\d(\.\d+)?)?)?"


def _format_fields(template: str) -> str:
    return ", ".join(f'{template.format(name)} AS "{name}"' for name in FIELDS)


RECORDS_CTES = f"""
split AS (
    SELECT *, list_transform(
        regexp_extract_all(',' || record_text, ',("(?:[^"]|"")*"|[^,]*)', 1),
        lambda cell: if(starts_with(cell, '"'), replace(cell[2:-2], '""', '"'), cell)) AS cells
    FROM csv_records),
bound AS (
    SELECT *, first_value(cells) OVER file AS header, row_number() OVER file AS place
    FROM split WINDOW file AS (PARTITION BY file_name ORDER BY record_no)),
records AS (
    SELECT file_name, record_no, record_text, true AS is_object,
        row_number() OVER (ORDER BY file_name, record_no) AS arrival,
        {_format_fields("cells[len(header) + 1 - list_position(list_reverse(header), '{}')]")}
    FROM bound WHERE place > 1 AND record_text <> '')"""

MESSAGES_CTES = f"""
objects AS (
    SELECT *, CASE WHEN json_valid(payload) THEN if(json_type(payload) = 'OBJECT', payload, NULL)
        END AS body
    FROM topic_messages),
messages AS (
    SELECT msg_partition, msg_offset, published_at, body IS NOT NULL AS is_object,
        row_number() OVER (ORDER BY published_at, msg_partition, msg_offset) AS arrival,
        {_format_fields("json_extract_string(body, '$.{}')")}
    FROM objects)"""


def _regex_match_sql(field: str, pattern: str) -> str:
    trimmed = f"trim(\"{field}\", ' ')"
    return f"CASE WHEN regexp_full_match({trimmed}, '{pattern}') THEN {trimmed} END"


def repaired_double_sql(field: str) -> str:
    return f"trunc(TRY_CAST({_regex_match_sql(field, _NUMBER_PATTERN + '|[+-]?(?i:inf|infinity)')} AS DOUBLE))"


def _cast_field_sql(field: str, profile: SchemaProfile) -> str:
    dtype = profile.types[field]
    if field in REPAIRED_INTEGERS:
        integer_type = "HUGEINT" if dtype == "string" else "BIGINT"
        return (
            f"CAST(TRY_CAST({repaired_double_sql(field)} AS {integer_type}) AS {dtype})"
        )
    if field in profile.max_lengths:
        trimmed = f"rtrim({field}, ' ')"
        return f"if(length({trimmed}) <= {profile.max_lengths[field]}, {trimmed}, NULL)"
    if dtype in ("date", "timestamp_ntz"):
        text = _regex_match_sql(
            field, _DATE_PATTERN if dtype == "date" else _DATE_PATTERN + _TIME_PATTERN
        )
        year_first = rf"regexp_replace({text}, '^(\d+)/(\d+)/(\d+)', '\3-\1-\2')"
        return f"TRY_CAST({year_first} AS {dtype.removesuffix('_ntz')})"
    patterns = {
        "int": r"[+-]?\d+",
        "smallint": r"[+-]?\d+",
        "double": _NUMBER_PATTERN + "|[+-]?(?i:inf|infinity|nan)",
    }
    text = (
        f'"{field}"'
        if dtype == "string"
        else _regex_match_sql(field, patterns.get(dtype, _NUMBER_PATTERN))
    )
    return f"TRY_CAST({text} AS {dtype})"


def checked(source_table: str, profile: SchemaProfile = PROFILE_A) -> str:
    """Build the `checked` CTE: source rows with typed fields and validation errors in `reasons`."""
    error_exprs = []
    for name in sorted(FIELDS):
        input_expr = (
            repaired_double_sql(name) if name in REPAIRED_INTEGERS else f'"{name}"'
        )
        should_validate = (
            "true" if name in profile.required else f"{input_expr} IS NOT NULL"
        )
        error_exprs.append(
            f"if({should_validate} AND {_cast_field_sql(name, profile)} IS NULL, '{name}', NULL)"
        )
    typed_columns = ", ".join(
        f'{_cast_field_sql(name, profile)} AS "{name}"' for name in FIELDS
    )
    return f"""
judged AS (
    SELECT *, if(is_object, concat_ws(',', {", ".join(error_exprs)}), 'payload') AS reasons
    FROM {source_table}),
checked AS (SELECT * REPLACE ({typed_columns}) FROM judged)"""


def build_load_ctes(target_table: str | None) -> str:
    """Build the `outcomes` and `inserted` CTEs to load `checked`. Pass None for an empty store."""
    is_stored = (
        f"trans_num IN (SELECT trans_num FROM {target_table})"
        if target_table
        else "false"
    )
    return f"""
ranked AS (
    SELECT *, min(if(reasons = '', arrival, NULL)) OVER (PARTITION BY trans_num) AS first_arrival
    FROM checked),
outcomes AS (
    SELECT *, CASE WHEN reasons <> '' THEN 'rejected' WHEN trans_num IS NULL THEN 'keyless'
        WHEN {is_stored} THEN 'stored' WHEN arrival > first_arrival THEN 'duplicate'
        ELSE 'new' END AS outcome
    FROM ranked),
inserted AS (SELECT * FROM outcomes WHERE outcome IN ('new', 'keyless'))"""


def rounded_ratio_sql(numerator: str, denominator: str, scale: int) -> str:
    """Build SQL for a ratio rounded half away from zero using integer arithmetic."""
    cents = f"abs(CAST({numerator} * 100 AS HUGEINT))"
    unscaled = f"({cents} * {2 * 10**scale} + 100 * {denominator}) // nullif(200 * {denominator}, 0)"
    return f"CAST(sign({numerator}) * ({unscaled}) AS DECIMAL(28, 0)) * {10**-scale:.{scale}f}"


AVG_AMT = f"round({rounded_ratio_sql('sum(amt)', 'count(amt)', 6)}, 4)"
RATE_LABELLED = rounded_ratio_sql("sum(is_fraud)", "count(is_fraud)", 4)
RATE_OVERALL = rounded_ratio_sql("sum(is_fraud)", "count(*)", 6)
AVG_CITY_POP = rounded_ratio_sql("sum(city_pop)", "count(city_pop)", 2)
DISTINCT_CARD_COUNT = "count(DISTINCT [cc_num])"
VELOCITY = rounded_ratio_sql("count(*)", DISTINCT_CARD_COUNT, 2)

GROUP_MEASURES = f"""{AVG_AMT} AS avg_amt, count(*) AS total_transactions,
    sum(is_fraud)::BIGINT AS fraud_count, {RATE_LABELLED} AS fraud_rate"""
QUARTER_MEASURES = f"""{AVG_AMT} AS avg_amt, count(*) AS total_transactions,
    sum(is_fraud)::BIGINT AS fraud_count, {RATE_OVERALL} AS fraud_rate,
    {AVG_CITY_POP} AS avg_city_pop"""


def cumulative_snapshot_sql(source_table: str) -> str:
    return f"""
SELECT '2025-Q1' AS quarter_label, TIMESTAMP '2025-01-01' AS batch_run_ts, category, state,
    {GROUP_MEASURES}, (SELECT {VELOCITY} FROM {source_table}) AS avg_velocity_per_card
FROM {source_table} GROUP BY category, state"""


def quarter_snapshot_sql(source_table: str) -> str:
    return f"""
SELECT '2024-Q4' AS batch_quarter, TIMESTAMP '2024-12-31 23:59:59' AS run_timestamp, category,
    {QUARTER_MEASURES}
FROM {source_table} WHERE {IN_LAST_QUARTER} GROUP BY category"""


def ranked_snapshot_sql(condition: str, order_by: str, limit: int | None = None) -> str:
    """Build a query that filters snapshot rows by `condition` and numbers them by `order_by`."""
    return f"""
SELECT (row_number() OVER (ORDER BY {order_by}))::INTEGER AS row_no, {SERVED_COLUMN_LIST}
FROM feature_history WHERE {condition} ORDER BY row_no {f"LIMIT {limit}" if limit else ""}"""


def group_join_condition(left: str, right: str) -> str:
    return " AND ".join(
        f"{left}.{key} IS NOT DISTINCT FROM {right}.{key}" for key in GROUP
    )
