"""Column expressions for parsing the two wire formats: CSV records and JSON objects."""

from collections.abc import Sequence
from uuid import uuid4

from pyspark.sql import Column
from pyspark.sql import functions as F

from cardloom.schemas import to_ddl

_QUOTED_CONTENT = r'(?:[^"]++|"")*+'
# Matches a comma and the following cell. The capture group excludes the enclosing quotes of a
# properly quoted cell; any other quote is treated as a literal character.
_CELL = rf',"?((?<="){_QUOTED_CONTENT}(?="(?:,|\z))|(?<=,)[^,]*+)'
_UNFINISHED_RECORD = rf'^(?:(?:"{_QUOTED_CONTENT}"|(?!"))[^,]*+,)*+"{_QUOTED_CONTENT}\z'

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "damage",
    **dict.fromkeys(("maxNestingDepth", "maxNumLen", "maxStringLen"), str(2**31 - 1)),
}
_JSON_WHITESPACE = r"[ \t\r\n]*+"
_JSON_NUMBER = r"-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?(?:[eE][+-]?[0-9]++)?"
# Captures the text before the next unquoted number, then the number, which must precede , } or ].
_NEXT_NUMBER = rf'\G((?:"(?:[^"\\]++|\\.)*+"|[^"0-9-]++)*+)({_JSON_NUMBER})(?={_JSON_WHITESPACE}[,}}\]])'
# Marks content that the decoder inserts into a payload. Random so that producers cannot forge it.
_SENTINEL = uuid4().hex


def split_csv_record(record: Column) -> Column:
    """Split a record on unquoted commas. Embedded quotes stay escaped; see `unescape_csv_cells`."""
    return F.regexp_extract_all(F.concat(F.lit(","), record), F.lit(_CELL), 1)


def unescape_csv_cells(record: Column, cells: Column) -> Column:
    """Unescape doubled quotes in a record's cells."""
    unescaped = F.transform(
        cells, lambda cell: F.replace(cell, F.lit('""'), F.lit('"'))
    )
    return F.when(record.contains('""'), unescaped).otherwise(cells)


def has_odd_quotes(line: Column) -> Column:
    return (F.octet_length(line) - F.octet_length(F.replace(line, F.lit('"')))) % 2 == 1


def ends_inside_quotes(line: Column) -> Column:
    """Return whether a record starting on this line has a quoted cell that continues past it."""
    return line.contains('"') & line.rlike(_UNFINISHED_RECORD)


def parse_json_envelope(payload: Column, field_names: Sequence[str]) -> Column:
    """Parse a payload into an envelope for `json_object`, reading the given fields as strings.

    `from_json` ignores trailing content after the first value. To detect it, the payload is wrapped
    in a sentinel-keyed array and followed by a sentinel object, which is the second element only if
    the payload is exactly one complete value. Numbers are converted to sentinel-delimited strings
    because the parser would otherwise normalize 12.50 to '12.5'.
    """
    quoted = F.regexp_replace(payload, _NEXT_NUMBER, f'$1"{_SENTINEL}$2{_SENTINEL}"')
    body = F.when(_may_contain_numbers(payload), quoted).otherwise(payload)
    wrapped = F.concat(
        F.lit(f'{{"{_SENTINEL}":['), body, F.lit(f',{{"_end":"{_SENTINEL}"}}]}}')
    )
    schema = to_ddl(dict.fromkeys([*field_names, "_end"], "string"))
    return F.from_json(
        wrapped,
        f"`{_SENTINEL}` array<struct<{schema}>>, damage string",
        _STRICT_JSON_OPTIONS,
    )


def json_object(
    payload: Column, envelope: Column, field_names: Sequence[str]
) -> Column:
    """Return the fields as a struct, or null if the payload is not exactly one JSON object."""

    def strip_sentinels(parsed: Column) -> Column:
        stripped = (
            F.regexp_replace(parsed[n], f'"?{_SENTINEL}(.+?){_SENTINEL}"?', "$1")
            for n in field_names
        )
        restored = F.struct(
            *(value.alias(name) for name, value in zip(field_names, stripped))
        )
        return F.when(_may_contain_numbers(payload), restored).otherwise(
            parsed.dropFields("_end")
        )

    values = envelope[_SENTINEL]
    is_single_value = F.isnull(envelope["damage"]) & (
        F.get(values, 1)["_end"] == _SENTINEL
    )
    first_value = F.get(F.transform(F.slice(values, 1, 1), strip_sentinels), 0)
    return F.when(is_single_value & F.isnotnull(F.get(values, 0)), first_value)


def _may_contain_numbers(payload: Column) -> Column:
    return payload.contains("[") | payload.rlike(
        rf":(?<![0-9]:){_JSON_WHITESPACE}[-0-9]"
    )
