"""Readers for UTF-8 CSV files with a header row and quotes escaped by doubling.

All readers build on `read_csv_records`, which splits even a single file across tasks while
preserving line breaks inside quoted fields. Both LF and CRLF line endings are supported.
"""

from __future__ import annotations

import csv
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    explode,
    format_string,
    get,
    inline,
    isnull,
    left,
    length,
    lit,
    monotonically_increasing_id,
    octet_length,
    raise_error,
    row_number,
    sort_array,
    struct,
    transform,
    when,
)
from pyspark.sql.types import StructType

from tallyhouse.functions import csv_fields
from tallyhouse.functions.numbers import integer_divide
from tallyhouse.operators.sizing import repartition_for_parallelism
from tallyhouse.workspace import materialize_with_metrics

CSV_FORMAT = {
    "header": "true",
    "encoding": "UTF-8",
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
MAX_RECORD_BYTES = 2**21
_SPLIT_KEY_COLUMNS = ["file_name", "_split"]


def read_csv_records(
    spark: SparkSession, path: str, max_record_bytes: int = MAX_RECORD_BYTES
) -> DataFrame:
    """Read unparsed CSV records as `file_name`, `line_no`, `last_line_no` and `line_text`.

    A line continues the previous one if an odd number of quotes precede it in the file. After a
    quote that is never closed, each line is a separate record. If two stray quotes would produce
    a record larger than `max_record_bytes`, its lines are not concatenated. The record keeps its
    line range and only its first line, whose unclosed quote marks it as malformed.
    """
    return _read_records(spark, path, max_record_bytes).drop("_split", "_place")


def read_text_csv(spark: SparkSession, path: str, fields: Sequence[str]) -> DataFrame:
    """Read the given `fields` as string columns, preceded by a zero-based `seq_no`.

    Records are numbered by file name, then by position in the file; blank lines are skipped.
    Fields that are empty or missing from the header or record are null. A missing file or header,
    mismatched headers or invalid quoting raises an error.
    """
    text = col("line_text")
    is_header = col("line_no") == 1
    records, headers = materialize_with_metrics(
        _read_records(spark, path, MAX_RECORD_BYTES),
        least=F.min(when(is_header, text)),
        greatest=F.max(when(is_header, text)),
    )
    header_names = next(csv.reader([headers.get("greatest") or ""]))
    if set(fields).isdisjoint(header_names):
        raise ValueError(
            f"{path} has no header with any of the fields {', '.join(fields)}"
        )
    if headers["least"] != headers["greatest"]:
        raise ValueError(f"the files of {path} have different headers")

    data_records = records.filter(~is_header & (text != ""))
    raw_fields = col("_fields")
    parsed_df = repartition_for_parallelism(data_records).join(
        _compute_split_offsets(data_records), _SPLIT_KEY_COLUMNS
    )
    parsed_df = parsed_df.withColumn("_fields", csv_fields.split_text_fields(text))
    is_fully_parsed = octet_length(array_join(raw_fields, ",")) == octet_length(text)
    validated_fields = when(is_fully_parsed, raw_fields).otherwise(
        _raise_malformed_record(lit("quoting"))
    )

    def extract_field(name: str) -> Column:
        field = get(
            raw_fields, header_names.index(name) if name in header_names else -1
        )
        return csv_fields.unquote_text_field(field).alias(name)

    seq_no = (col("_before") + col("_place") - 1).alias("seq_no")
    validated_df = parsed_df.withColumn("_fields", explode(array(validated_fields)))
    return validated_df.select(seq_no, *map(extract_field, fields))


def validate_typed_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Parse each non-header record into a typed `row` with its file, line range and any `fault`."""
    text, fields = col("line_text"), col("fields")
    unquoted = transform(csv_fields.split_fields(text), csv_fields.unquote)
    return (
        read_csv_records(spark, path)
        .filter(col("line_no") != 1)
        # Wrap the field split in a generator so that pushed-down filters don't re-evaluate it.
        .withColumn("fields", explode(array(unquoted)))
        .withColumn("row", csv_fields.parse_typed_row(fields, schema))
        .withColumn(
            "fault", csv_fields.malformed_reason(text, fields, col("row"), schema)
        )
        .select("file_name", "line_no", "last_line_no", "fault", "row")
    )


def read_typed_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Lazily read CSV records, mapping fields to `schema` by position.

    A malformed record fails the query with its file and line, whichever columns the query uses.
    """
    row = when(isnull("fault"), col("row")).otherwise(
        _raise_malformed_record(col("fault"))
    )
    return validate_typed_csv(spark, path, schema).select(inline(array(row)))


def _raise_malformed_record(reason: Column) -> Column:
    message = "malformed record (%s) in %s, line %d to %d"
    return raise_error(
        format_string(message, reason, "file_name", "line_no", "last_line_no")
    )


def _compute_split_offsets(records: DataFrame) -> DataFrame:
    # The global window holds only one row per split, which avoids sorting the records themselves.
    split_counts = records.groupBy(*_SPLIT_KEY_COLUMNS).count()
    running_count = F.sum("count").over(
        Window.partitionBy(lit(0)).orderBy(*_SPLIT_KEY_COLUMNS)
    )
    return split_counts.select(
        *_SPLIT_KEY_COLUMNS, (running_count - col("count")).alias("_before")
    )


def _read_records(spark: SparkSession, path: str, max_record_bytes: int) -> DataFrame:
    """Read records with their starting `_split` and position among its data records (`_place`)."""
    lines = _read_numbered_lines(spark, path)
    # Concatenate within each split first, so no task receives more than one split's worth of lines.
    partial_records = _concat_fragments(
        lines.filter("_is_fragment"), [*_SPLIT_KEY_COLUMNS, "_record"], max_record_bytes
    )
    multiline_records = _concat_fragments(
        partial_records, ["file_name", "_record"], max_record_bytes
    )
    records = (
        lines.filter("NOT _is_fragment")
        .select(*multiline_records.columns)
        .union(multiline_records)
    )
    text = coalesce("text", "start.text")
    stripped_text = when(text.endswith("\r"), left(text, length(text) - 1)).otherwise(
        text
    )
    return records.select(
        "file_name",
        "start.line_no",
        "last_line_no",
        stripped_text.alias("line_text"),
        "start._split",
        "start._place",
    )


def _read_numbered_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read numbered lines, tagging fragments of multiline records with a per-file `_record` id.

    One scan counts lines and quotes per split to find each split's line offset and quote state.
    """
    lines = spark.read.text(path, lineSep="\n", recursiveFileLookup=True).select(
        col("_metadata.file_path").alias("file_name"),
        col("_metadata.file_block_start").alias("_split"),
        monotonically_increasing_id().alias("_row"),
        col("value").alias("text"),
        csv_fields.has_unclosed_quote(col("value")).cast("long").alias("toggles"),
    )
    file_window = Window.partitionBy("file_name")
    running_file_window = file_window.orderBy("_split")
    split_stats = lines.groupBy(*_SPLIT_KEY_COLUMNS).agg(
        count("*").alias("lines"), F.sum("toggles").alias("toggles")
    )
    split_stats = split_stats.select(
        *_SPLIT_KEY_COLUMNS,
        (F.sum("lines").over(running_file_window) - col("lines")).alias("lines_before"),
        (F.sum("toggles").over(running_file_window) - col("toggles")).alias(
            "toggles_before"
        ),
        F.sum("toggles").over(file_window).alias("toggles_in_file"),
    )
    split_window = Window.partitionBy(*_SPLIT_KEY_COLUMNS).orderBy("_row")
    running_split_window = split_window.rowsBetween(Window.unboundedPreceding, 0)
    numbered_lines = lines.join(split_stats, _SPLIT_KEY_COLUMNS).withColumns(
        {
            "line_no": col("lines_before") + row_number().over(running_split_window),
            "so_far": col("toggles_before")
            + F.sum("toggles").over(running_split_window),
        }
    )

    def is_inside_quotes(toggle_count: Column) -> Column:
        return (toggle_count % 2 == 1) & (toggle_count < col("toggles_in_file"))

    is_continuation = is_inside_quotes(col("so_far") - col("toggles"))
    starts_data_record = (
        ~is_continuation & (col("line_no") > 1) & ~col("text").isin("", "\r")
    )
    return numbered_lines.withColumn(
        "_place", count_if(starts_data_record).over(running_split_window)
    ).select(
        *_SPLIT_KEY_COLUMNS,
        (is_continuation | is_inside_quotes(col("so_far"))).alias("_is_fragment"),
        integer_divide(col("so_far") + 1, 2).alias("_record"),
        struct("line_no", "_split", "_place", "text").alias("start"),
        col("line_no").alias("last_line_no"),
        (octet_length("text").cast("long") + 1).alias("bytes"),
        "text",
    )


def _concat_fragments(
    fragments: DataFrame, keys: Sequence[str], max_bytes: int
) -> DataFrame:
    """Concatenate fragments per key, checking size first. `text` is null above `max_bytes`."""
    is_within_limit = F.sum("bytes").over(Window.partitionBy(*keys)) <= max_bytes
    size_checked_df = fragments.withColumn(
        "kept", when(is_within_limit, struct("last_line_no", "text"))
    )
    sorted_texts = sort_array(collect_list("kept"))["text"]
    return size_checked_df.groupBy(*keys).agg(
        F.min("start").alias("start"),
        F.max("last_line_no").alias("last_line_no"),
        F.sum("bytes").alias("bytes"),
        when(count("kept") > 0, array_join(sorted_texts, "\n")).alias("text"),
    )
