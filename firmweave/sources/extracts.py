"""Parse CSV extracts line by line. Each file may have its own header, and any line may be malformed.

`lines_df` has `file_name` (whose top-level folder names the feed), `line_no` (1 is the header) and
`line_text`. Lines are validated against a joined header without being grouped by file, so one huge
file scales as well as many small ones.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from firmweave.feeds import FEEDS, Feed
from firmweave.functions.csv_line import (
    unquote_field,
    has_valid_quoting,
    split_fields,
    strip_bom,
)
from firmweave.operators.joins import lookup

REJECTED_LINES = ("quarantine", "rejected_lines")
_REJECTION_COLUMNS = ("feed", "reason", "line_text")


def records_table(feed: Feed) -> tuple[str, str]:
    return "extracts", feed.name


def is_in_feed_folder(feed: Feed) -> Column:
    return F.startswith("file_name", F.lit(f"{feed.name}/"))


def _with_feed(lines_df: DataFrame) -> DataFrame:
    feed_name = F.coalesce(
        *(F.when(is_in_feed_folder(feed), feed.name) for feed in FEEDS)
    )
    return lines_df.withColumn("feed", feed_name).filter("feed IS NOT NULL")


def _read_headers(files_df: DataFrame) -> DataFrame:
    """Parse each file's `first_line` into column names and find the position of each declared column."""
    declared_columns = F.coalesce(
        *(
            F.when(is_in_feed_folder(feed), F.split(F.lit(",".join(feed.columns)), ","))
            for feed in FEEDS
        )
    )
    header_columns = F.when(
        has_valid_quoting("header"), F.transform(split_fields("header"), unquote_field)
    ).otherwise(F.array())
    return (
        files_df.withColumn("header", strip_bom("first_line"))
        .withColumns({"declared": declared_columns, "names": header_columns})
        .selectExpr(
            "*",
            "transform(declared, name -> int(array_position(names, name))) AS positions",
            "forall(declared, name -> size(filter(names, found -> found = name)) = 1) AS loadable",
        )
    )


def check_headers(lines_df: DataFrame) -> DataFrame:
    """Report schema drift between each file's header and its feed's declared columns."""
    files_df = (
        _with_feed(lines_df)
        .groupBy("file_name", "feed")
        .agg(F.expr("count_if(line_no > 1) AS data_lines"))
    )
    first_lines_df = lines_df.filter("line_no = 1").selectExpr(
        "file_name", "line_text AS first_line"
    )
    return _read_headers(files_df.join(first_lines_df, "file_name", "left")).selectExpr(
        "file_name",
        "feed",
        "array_sort(array_except(declared, names)) AS missing_columns",
        "array_sort(array_except(array_compact(names), declared)) AS extra_columns",
        "loadable",
        "loadable AND positions != array_sort(positions) AS reordered",
        "data_lines",
    )


def validate_lines(lines_df: DataFrame) -> DataFrame:
    """Split each data line into `fields` and add a rejection `reason`, which is null for valid lines."""
    feed_lines_df = _with_feed(lines_df)
    first_lines_df = feed_lines_df.filter("line_no = 1").selectExpr(
        "file_name", "line_text AS first_line"
    )
    headers_df = _read_headers(first_lines_df).selectExpr(
        "file_name", "header", "loadable", "positions", "size(names) AS width"
    )
    reason = (
        F.when(F.expr("loadable IS NOT TRUE"), "bad_header")
        .when(F.expr("line_text = ''"), "empty")
        .when(F.expr("line_text = header"), "repeated_header")
        .when(~has_valid_quoting("line_text"), "bad_quotes")
        .when(F.expr("size(fields) < width"), "too_few_fields")
        .when(F.expr("size(fields) > width"), "too_many_fields")
    )
    data_lines_df = lookup(feed_lines_df.filter("line_no > 1"), headers_df, "file_name")
    return data_lines_df.withColumn("fields", split_fields("line_text")).withColumn(
        "reason", reason
    )


def accepted_records(validated_df: DataFrame, feed: Feed) -> DataFrame:
    """Parse a feed's valid lines into its declared columns, regardless of each file's column order."""
    field_exprs = [
        f"get(fields, positions[{index}] - 1) AS {name}"
        for index, name in enumerate(feed.columns)
    ]
    return (
        validated_df.filter(is_in_feed_folder(feed) & F.isnull("reason"))
        .selectExpr("file_name", "line_no", *field_exprs)
        .withColumns({name: unquote_field(F.col(name)) for name in feed.columns})
    )


def rejected_lines(validated_df: DataFrame) -> DataFrame:
    return validated_df.filter("reason IS NOT NULL").select(
        "file_name", "line_no", *_REJECTION_COLUMNS
    )


def route_lines(lines_df: DataFrame) -> dict[tuple[str, str], DataFrame]:
    """Route each data line to either its feed's table or the quarantine. Return DataFrames keyed by (layer, name)."""
    validated_df = validate_lines(lines_df)
    accepted_by_table = {
        records_table(feed): accepted_records(validated_df, feed) for feed in FEEDS
    }
    return {**accepted_by_table, REJECTED_LINES: rejected_lines(validated_df)}


def routed_schemas() -> dict[tuple[str, str], str]:
    """Return the DDL schema of each table that `route_lines` produces."""
    string_columns = {
        **{records_table(feed): feed.columns for feed in FEEDS},
        REJECTED_LINES: _REJECTION_COLUMNS,
    }
    return {
        table: ", ".join(
            [
                "file_name string",
                "line_no bigint",
                *(f"{name} string" for name in names),
            ]
        )
        for table, names in string_columns.items()
    }


def add_scan_row_id(text: DataFrame) -> DataFrame:
    """Add `row_id`. Call this directly after scanning text files, while each block's lines are still in order."""
    return text.withColumn("row_id", F.monotonically_increasing_id())


def number_lines(scan_df: DataFrame) -> DataFrame:
    """Assign line numbers to a materialised scan with `file_name`, `block_start`, `row_id` and `line_text`.

    Spark splits a large file into blocks and reads each in order. A line's number is its position in
    its block plus the line count of the preceding blocks, so no task has to process a whole file.
    """
    block_key = ["file_name", "block_start"]
    block_sizes_df = scan_df.groupBy(*block_key).agg(
        F.count("*").alias("lines"), F.max("row_id").alias("last_row_id")
    )
    block_ends_df = block_sizes_df.withColumn(
        "last_line",
        F.sum("lines").over(Window.partitionBy("file_name").orderBy("block_start")),
    )
    return lookup(scan_df, block_ends_df, block_key, "inner").selectExpr(
        "file_name", "last_line - (last_row_id - row_id) AS line_no", "line_text"
    )
