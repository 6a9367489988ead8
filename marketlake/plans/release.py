"""Write-audit-publish releases: quarantine invalid records, build and test the rest in isolation, then publish.

A release is one directory with its own silver, gold and quarantine data. It is committed atomically before the
catalog is updated, so a failed or interrupted release leaves the previous tables readable.
"""

from __future__ import annotations

import hashlib
from collections.abc import Mapping, Sequence
from functools import partial
from graphlib import TopologicalSorter

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, isnull, lit, when
from pyspark.sql.types import StringType, StructField, StructType

from marketlake.models.gold import GOLD_INPUTS, GOLD_TABLES
from marketlake.models.silver import LISTING_PRICE_HISTORY, LISTINGS_CURRENT
from marketlake.operators.joins import lookup_join
from marketlake.plans.build import analyze_gold, free_disk_after
from marketlake.plans.gate import GateReport, ModelResult, build_and_test, trial_of
from marketlake.plans.register import (
    current_release,
    gold_versions,
    publish_metrics,
    publish_release,
)
from marketlake.plans.warehouse import BRONZE, SILVER, Warehouse
from marketlake.quality.assertions import ASSERTIONS
from marketlake.quality.rules import AcceptedValues, NotNull, Relationship, Rule
from marketlake.session import run_concurrently
from marketlake.sources.feeds import INCREMENTAL_FEEDS
from marketlake.storage.scratch import TABLE_CODEC

RELEASED = "released"

# Row-level rule types in priority order: the first rule that a record violates becomes its outcome.
_ROW_LEVEL_RULES = (NotNull, AcceptedValues, Relationship)


def release(warehouse: Warehouse, rules: Sequence[Rule] = ASSERTIONS) -> GateReport:
    """Build silver and gold from the valid records in the registered bronze tables, and publish if all rules pass.

    Only a record's latest version is validated, with no fallback to an older one. Children of quarantined records
    are quarantined too. Rerunning with the same input creates no new release. The caller must hold the lock.
    """
    spark = warehouse.spark
    releases = warehouse.releases
    files = [
        file
        for feed in INCREMENTAL_FEEDS
        for file in spark.table(warehouse.name(BRONZE, feed.name)).inputFiles()
    ]
    digest = hashlib.sha256(repr([sorted(files), list(rules)]).encode()).hexdigest()

    version = current_release(warehouse)
    if version is None or releases.note(version)["source"] != digest:
        silver = [*GOLD_INPUTS, LISTING_PRICE_HISTORY.name]
        with trial_of(warehouse, releases.folder.draft()) as trial:
            _write_validated_records(trial, rules)
            free_disk_after(trial, [trial.folder / SILVER])
            report = build_and_test(trial, silver, rules)
        if not report.releasable:
            return report
        meta = {
            "source": digest,
            SILVER: silver,
            "after_builds": gold_versions(warehouse),
            "verdicts": report.verdicts,
        }
        version = releases.publish(write=trial.folder.move_to, note=meta)

    publish_release(warehouse, version)
    run_concurrently(
        spark, [partial(analyze_gold, warehouse), partial(publish_metrics, warehouse)]
    )
    return GateReport(
        tuple(ModelResult(*result) for result in releases.note(version)["verdicts"])
    )


def read_quarantined_records(warehouse: Warehouse, model: str) -> DataFrame:
    """Read a model's quarantined records from the latest release; `outcome` is the first rule each one violated."""
    if (version := warehouse.releases.latest()) is None:
        raise FileNotFoundError(f"Nothing has been released at {warehouse.folder}")
    schema = StructType(
        [
            *warehouse.schema_of(_get_source_model(model)),
            StructField("outcome", StringType()),
        ]
    )
    folder = warehouse.releases.path(version) / "quarantine" / _get_source_model(model)
    return warehouse.spark.read.schema(schema).parquet(str(folder))


def _write_validated_records(trial: Warehouse, rules: Sequence[Rule]) -> None:
    """Split each silver model into valid and quarantined records, processing parents before their children."""
    models, valid_dfs = trial.over_bronze(), {}
    model_rules = {
        name: [rule for rule in rules if _get_source_model(rule.model) == name]
        for name in GOLD_INPUTS
    }

    def split_model(name: str) -> None:
        df = models.model(name)
        quarantine = trial.folder / "quarantine" / name
        silver = trial.folder / SILVER / name
        outcome_df = _with_outcome(df, model_rules[name], valid_dfs)
        outcome_df.write.parquet(
            str(quarantine), partitionBy="outcome", compression=TABLE_CODEC
        )
        valid_partition = quarantine / f"outcome={RELEASED}"
        valid_partition.make_folder()
        valid_partition.move_to(silver)
        valid_dfs[name] = trial.spark.read.schema(df.schema).parquet(str(silver))

    def write_history(name: str) -> None:
        listings = valid_dfs[LISTINGS_CURRENT.name].select("listing_id")
        history = lookup_join(models.model(name), listings, ["listing_id"], "left_semi")
        history.write.parquet(
            str(trial.folder / SILVER / name), compression=TABLE_CODEC
        )

    dag = TopologicalSorter({LISTING_PRICE_HISTORY.name: [LISTINGS_CURRENT.name]})
    for name in GOLD_INPUTS:
        dag.add(
            name,
            *(
                _get_source_model(rule.parent)
                for rule in model_rules[name]
                if isinstance(rule, Relationship)
            ),
        )
    dag.prepare()
    (trial.folder / SILVER).make_folder()
    while ready := dag.get_ready():
        run_concurrently(
            trial.spark,
            [
                partial(split_model if name in GOLD_INPUTS else write_history, name)
                for name in ready
            ],
        )
        dag.done(*ready)


def _with_outcome(
    df: DataFrame, rules: Sequence[Rule], valid_dfs: Mapping[str, DataFrame]
) -> DataFrame:
    joined, outcomes = df, []
    row_rules = [
        rule
        for rule_type in _ROW_LEVEL_RULES
        for rule in rules
        if isinstance(rule, rule_type)
    ]
    for index, rule in enumerate(
        rule for rule in row_rules if rule.column in df.columns
    ):
        is_violation = rule.evidence()[0].condition
        if isinstance(rule, Relationship):
            columns = [
                f"{rule.parent_column} AS {rule.column}",
                f"true AS _has_parent_{index}",
            ]
            joined = lookup_join(
                joined,
                valid_dfs[_get_source_model(rule.parent)]
                .selectExpr(*columns)
                .distinct(),
                [rule.column],
            )
            is_violation &= isnull(f"_has_parent_{index}")
        outcomes.append(when(is_violation, rule.name))
    return joined.select(
        *df.columns, coalesce(*outcomes, lit(RELEASED)).alias("outcome")
    )


def _get_source_model(model: str) -> str:
    """Return the silver model with the same grain as `model`."""
    return GOLD_TABLES[model].reads[0] if model in GOLD_TABLES else model
