"""Write-audit-publish for full loads, so that an incomplete feed never overwrites the gold tables."""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import DataFrame

from firmweave.concurrency import map_concurrently
from firmweave.feeds import FeedFrames
from firmweave.plans import gold, models
from firmweave.plans.bronze import ORIGIN
from firmweave.plans.consolidation import consolidate
from firmweave.plans.silver import clean_raw
from firmweave.plans.suppression import suppress_erased_records
from firmweave.sources.literals import literal_frame
from firmweave.sources.scratch import scratch_scope
from firmweave.sources.warehouse import Warehouse

AUDIT_LOG = ("audit", "loads")
_AUDIT_SCHEMA = (
    "candidate string, measure string, live_before bigint, candidate_value bigint, passed boolean, published boolean, "
    "live_after bigint"
)


def audit_and_publish(
    warehouse: Warehouse,
    candidate: str,
    raw: FeedFrames,
    allowed_drop_percent: float = 10,
) -> DataFrame:
    """Stage the gold tables for a load, then publish all of them or none.

    The tables are discarded if any coverage count is more than `allowed_drop_percent` below its live
    value. Either way, the audit results (one row per count) are appended to the audit log and returned.
    """

    def collect_counts(report: DataFrame) -> dict[str, int]:
        return report.drop(gold.REPORTED_AT).first().asDict()

    counts_before = collect_counts(warehouse.read(*models.COVERAGE))
    with scratch_scope():
        cleaned = raw.map(
            lambda feed, df: clean_raw(
                feed, suppress_erased_records(warehouse, feed, df)
            )
        )
        master_version = warehouse.stage(
            gold.to_master_table(consolidate(cleaned)), *models.MASTER
        )
    # The master contains every entity column, so the other four tables can be built without materializing the entities.
    tables = gold.build_gold_tables(
        warehouse.read_version(master_version)
        .drop("id")
        .withColumnRenamed("source", ORIGIN)
    )
    derived_models = [model for model in models.GOLD if model != models.MASTER]
    staged_versions = map_concurrently(
        warehouse.spark,
        lambda model: warehouse.stage(tables[model], *model),
        derived_models,
    )

    candidate_counts = collect_counts(
        warehouse.read_version(staged_versions[derived_models.index(models.COVERAGE)])
    )
    min_ratio = 1 - Fraction(str(allowed_drop_percent)) / 100
    passed = {
        measure: candidate_counts[measure] >= min_ratio * live_count
        for measure, live_count in counts_before.items()
    }
    should_publish = all(passed.values())
    for version in (master_version, *staged_versions):
        (warehouse.commit if should_publish else warehouse.discard)(version)

    counts_after = collect_counts(warehouse.read(*models.COVERAGE))
    rows = [
        (
            candidate,
            name,
            counts_before[name],
            candidate_counts[name],
            passed[name],
            should_publish,
            counts_after[name],
        )
        for name in counts_before
    ]
    audit = literal_frame(warehouse.spark, rows, _AUDIT_SCHEMA)
    latest_log_version = warehouse.latest(*AUDIT_LOG)
    warehouse.append_batch(
        audit,
        *AUDIT_LOG,
        batch_id=latest_log_version.number + 1 if latest_log_version else 0,
    )
    return audit
