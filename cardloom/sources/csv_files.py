"""Read CSV files as unparsed records: (file_name, record_no, record_text).

Spark's CSV source is unsuitable here: it applies one header to all files, cannot distinguish empty
fields from missing ones, and reads each file in a single task in multiline mode. This module uses
the text source to read lines in parallel instead. Only the lines of multiline records are shuffled
for reassembly. `record_no` is the 0-based number of the record's first line.
"""

import re
from codecs import BOM_UTF8
from collections import defaultdict
from collections.abc import Iterator

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cardloom.functions.formats import ends_inside_quotes, has_odd_quotes
from cardloom.operators.projection import create_empty_df, union_all
from cardloom.runtime.folders import Folder
from cardloom.runtime.scratch import (
    materialize,
    materialize_with_aggregate,
    scratch_path,
)
from cardloom.scaling.joins import join_dimension
from cardloom.scaling.sequences import with_previous_row, with_row_number
from cardloom.schemas import CSV_RECORDS, IS_HEADER, RECORD_ORDER
from cardloom.sources.dataset import is_parquet, read_for_parsing

_FILE_KEY = ["file_name"]
# Matches the first record (quoted fields, literal quotes, other text) and captures the next two
# bytes, which identify the line separator.
_HEADER = re.compile(
    rb'(?s)(?:(?<![^,])"(?:[^"]++|"")*+"|(?<=[^,])"|[^"\r\n])*+([\r\n].)'
)
_HEADER_PEEK_SIZES = (1 << 12, 1 << 20)


def read_csv_records(
    spark: SparkSession, path: str, mark_headers: bool = False
) -> DataFrame:
    """Read a CSV file, all files under a directory, or a `.parquet` table of unparsed records.

    Each file may use LF, CRLF or CR line endings. A line with a quote that is never closed becomes
    its own record and is rejected during loading. With `mark_headers`, records read from CSV files
    also include the `IS_HEADER` column.
    """
    root = Folder(spark, path)
    if not root.exists():
        raise FileNotFoundError(f"no delivery found at {path}")
    if is_parquet(path):
        return read_for_parsing(spark, path, CSV_RECORDS)
    scans = list(_scan_lines(root))
    if not scans:
        return create_empty_df(spark, CSV_RECORDS)

    # Materialize first so that line numbers stay stable across task retries.
    lines_df, odd_quote_line_count = materialize_with_aggregate(
        union_all(scans), F.count_if("odd_quotes")
    )
    lines_df = _with_line_numbers(lines_df).withColumn(
        IS_HEADER, F.lit(mark_headers) & (F.col("record_no") == 0)
    )
    records_df = _join_quoted_lines(lines_df) if odd_quote_line_count else lines_df
    strip_cr_expr = r"if(endswith(line, '\r'), left(line, length(line) - 1), line)"
    records_df = records_df.selectExpr(
        *RECORD_ORDER, f"{strip_cr_expr} AS record_text", IS_HEADER
    )
    return records_df if mark_headers else records_df.drop(IS_HEADER)


def _scan_lines(root: Folder) -> Iterator[DataFrame]:
    """Yield the lines of all files, as one scan per line separator.

    Spark skips files whose names start with `_` or `.`, so those are read from renamed copies.
    """
    copies_dir = Folder(root.spark, scratch_path(root.spark, "hidden"))
    path_groups = defaultdict(list)
    for file_name, file in root.files():
        base_dir = root
        if re.search(r"(^|/)[_.][^/]*\Z", file_name):
            base_dir = copies_dir
            file = file.copy_to(copies_dir.child(f"{file_name}/copy"))
        path_groups[base_dir, _detect_line_separator(file)].append(
            re.sub(r"[][{}*?\\]", r"\\\g<0>", file.path)
        )

    for (base_dir, line_sep), paths in path_groups.items():
        file_name = _relative_file_path(base_dir)
        yield root.spark.read.text(paths, lineSep=line_sep).select(
            (
                file_name
                if base_dir is root
                else F.regexp_replace(file_name, r"/copy\z", "")
            ).alias("file_name"),
            F.col("_metadata.file_block_start").alias("block"),
            F.monotonically_increasing_id().alias("serial"),
            F.col("value").alias("line"),
            F.lit(line_sep).alias("line_end"),
            has_odd_quotes(F.col("value")).alias("odd_quotes"),
        )


def _detect_line_separator(file: Folder) -> str:
    """Return CR if the header ends in a bare CR, otherwise LF, which also handles CRLF."""
    for peek_size in _HEADER_PEEK_SIZES:
        if header_match := _HEADER.match(file.head(peek_size).removeprefix(BOM_UTF8)):
            return "\r" if re.fullmatch(rb"\r[^\n]", header_match[1]) else "\n"
    return "\n"


def _relative_file_path(root: Folder) -> Column:
    """Return the file path relative to `root`, or the file name if `root` is the file itself."""
    prefix_pattern = rf"^[^/]*(?://[^/]*)?/(?:[^/]+/){{0,{root.depth()}}}"
    encoded_path = F.regexp_replace("_metadata.file_path", prefix_pattern, "")
    return F.url_decode(F.replace(encoded_path, F.lit("+"), F.lit("%2B")))


def _with_line_numbers(lines_df: DataFrame) -> DataFrame:
    blocks_df = lines_df.groupBy("file_name", "block").agg(
        F.count("*").alias("lines"), F.max("serial").alias("last_serial")
    )
    last_line_no = (
        F.sum("lines").over(Window.partitionBy("file_name").orderBy("block")) - 1
    )
    offsets_df = blocks_df.select(
        "file_name", "block", (last_line_no - F.col("last_serial")).alias("shift")
    )
    return join_dimension(lines_df, offsets_df, ["file_name", "block"]).selectExpr(
        "file_name", "serial + shift AS record_no", "line", "line_end", "odd_quotes"
    )


def _join_quoted_lines(lines_df: DataFrame) -> DataFrame:
    """Reassemble records whose quoted fields span multiple lines.

    Flagged headers are materialized with these records, so finding them skips all other records.
    """
    span_lines_df = _find_quoted_spans(lines_df.filter("odd_quotes")).selectExpr(
        "file_name",
        "first_line",
        "explode(sequence(first_line, last_line)) AS record_no",
    )
    tagged_df = join_dimension(
        lines_df, span_lines_df, RECORD_ORDER, "left", sparse=True
    )
    tagged_df = tagged_df.withColumn(
        "first_line", F.expr(f"if({IS_HEADER}, record_no, first_line)")
    )
    sorted_lines = F.sort_array(F.collect_list(F.struct("record_no", "line")))["line"]
    reassembled_df = (
        tagged_df.filter("first_line IS NOT NULL")
        .groupBy("file_name", "first_line", "line_end")
        .agg(sorted_lines.alias("lines"), F.bool_or(IS_HEADER).alias(IS_HEADER))
        .selectExpr(
            "file_name",
            "first_line AS record_no",
            "array_join(lines, line_end) AS line",
            IS_HEADER,
        )
    )
    single_line_df = tagged_df.filter("first_line IS NULL").withColumn(
        IS_HEADER, F.lit(False)
    )
    return union_all([single_line_df, materialize(reassembled_df)])


def _find_quoted_spans(odd_quote_lines_df: DataFrame) -> DataFrame:
    """Pair the lines with an odd number of quotes into (file_name, first_line, last_line).

    A line with a literal quote, as in 5" pipe, is excluded: it neither opens a quoted field nor
    follows a line that does. A final unpaired line is also excluded.
    """
    quote_flags_df = odd_quote_lines_df.select(
        *RECORD_ORDER, ends_inside_quotes(F.col("line")).alias("opens")
    )
    boundaries_df = with_previous_row(
        materialize(quote_flags_df), _FILE_KEY, ["record_no"], ["opens"]
    )
    boundaries_df = materialize(boundaries_df.filter("opens OR previous.opens"))
    return (
        with_row_number(boundaries_df, _FILE_KEY, ["record_no"], "turn")
        .groupBy("file_name", F.expr("(turn + 1) div 2 AS pair"))
        .agg(
            F.min("record_no").alias("first_line"),
            F.max("record_no").alias("last_line"),
        )
        .filter("last_line > first_line")
    )
