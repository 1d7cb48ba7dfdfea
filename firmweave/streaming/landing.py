"""Exactly-once ingestion of CSV extracts from a landing directory."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from firmweave.concurrency import map_concurrently
from firmweave.feeds import FEEDS
from firmweave.operators.merge import union_all, union_tagged
from firmweave.sources import extracts
from firmweave.sources.files import Folder
from firmweave.sources.warehouse import Warehouse
from firmweave.streaming.runner import TriggerConfig, for_each_batch


def load_landed_files(
    warehouse: Warehouse, landing_dir: str, trigger: TriggerConfig = TriggerConfig()
) -> None:
    """Append each new file's valid lines to its feed's table and quarantine the rest.

    Files must arrive atomically, at any depth under a directory named after their feed. Lines end in LF or CRLF.
    """
    spark = warehouse.spark
    root = Folder(spark, landing_dir).absolute_path().rstrip("/") + "/"
    # `_metadata.file_path` is a URI in which "+" is literal, so escape it before URL-decoding.
    path_expr = (
        "url_decode(replace(parse_url(_metadata.file_path, 'PATH'), '+', '%2B'))"
    )
    raw_lines = (
        trigger.reader(spark)
        .text(landing_dir, lineSep="\n", recursiveFileLookup=True)
        .selectExpr(
            f"substr({path_expr}, {len(root) + 1}) AS file_name",
            "_metadata.file_block_start AS block_start",
            "if(endswith(value, char(13)), left(value, length(value) - 1), value) AS line_text",
        )
    )

    def load_batch(lines: DataFrame, batch_id: int) -> None:
        routed = extracts.route_lines(extracts.number_lines(lines))
        map_concurrently(
            spark,
            lambda table: warehouse.append_batch(routed[table], *table, batch_id),
            routed,
        )

    for table, schema in extracts.routed_schemas().items():
        warehouse.declare(schema, *table)
    for_each_batch(
        raw_lines,
        warehouse,
        "landed_files",
        trigger,
        load_batch,
        prepare=extracts.add_scan_row_id,
    )


def count_lines_per_file(warehouse: Warehouse) -> DataFrame:
    """Count the loaded and quarantined lines for each file."""
    records = {
        feed.name: warehouse.read(*extracts.records_table(feed)).select("file_name")
        for feed in FEEDS
    }
    loaded = union_tagged(records, "feed")
    grouped = union_all([loaded, warehouse.read(*extracts.REJECTED_LINES)]).groupBy(
        "file_name", "feed"
    )
    return grouped.agg(
        F.expr("count_if(reason IS NULL) AS rows_loaded"),
        F.count("reason").alias("rows_rejected"),
    )
