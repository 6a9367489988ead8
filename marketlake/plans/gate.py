"""Release gate: a trial build that skips any model whose upstream models failed their assertions."""

from __future__ import annotations

import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from marketlake.models.gold import GOLD_INPUTS, GOLD_TABLES
from marketlake.plans.build import build_gold
from marketlake.plans.register import publish_stored_silver
from marketlake.plans.warehouse import BRONZE, GOLD, SILVER, Warehouse
from marketlake.quality.assertions import ASSERTIONS
from marketlake.quality.rules import Rule, evaluate
from marketlake.session import run_concurrently, union_all
from marketlake.storage.paths import Location
from marketlake.storage.scratch import scratch_location

PASSED = "passed"
FAILED = "failed"
SKIPPED = "skipped"

MODEL_RESULT_SCHEMA = (
    "model string, status string, failed_assertions bigint, row_count bigint"
)


class ModelResult(NamedTuple):
    """The test result for one model. Counts are `None` if the model was skipped."""

    model: str
    status: str
    failed_assertions: int | None = None
    row_count: int | None = None


@dataclass(frozen=True)
class GateReport:
    """The per-model results of a trial build."""

    verdicts: tuple[ModelResult, ...]

    @property
    def releasable(self) -> bool:
        """Whether every model was built and passed its assertions."""
        return all(result.status == PASSED for result in self.verdicts)


def run_gate(warehouse: Warehouse, rules: Sequence[Rule] = ASSERTIONS) -> GateReport:
    """Build and test the gold tables and their upstream silver models from the warehouse's registered bronze layer.

    The warehouse's own silver and gold layers are neither read nor modified.
    """
    with trial_of(warehouse, scratch_location(warehouse.spark, "trial")) as trial:
        models = trial.over_bronze()
        writes = [
            partial(models.model(name).write.parquet, str(trial.folder / SILVER / name))
            for name in GOLD_INPUTS
        ]
        run_concurrently(trial.spark, writes)
        return build_and_test(trial, GOLD_INPUTS, rules)


@contextmanager
def trial_of(warehouse: Warehouse, location: Location) -> Iterator[Warehouse]:
    """Yield a trial warehouse on the same bronze layer, with silver and gold in one namespace dropped on exit."""
    namespace = f"trial_{uuid.uuid4().hex[:12]}"
    namespaces = {
        BRONZE: warehouse.namespaces[BRONZE],
        SILVER: namespace,
        GOLD: namespace,
    }
    trial = Warehouse(warehouse.spark, location, namespaces=namespaces)
    try:
        yield trial
    finally:
        warehouse.spark.sql(f"DROP DATABASE {namespace} CASCADE")


def build_and_test(
    trial: Warehouse, silver_models: Sequence[str], rules: Sequence[Rule]
) -> GateReport:
    """Test the trial's stored silver models, then build and test the gold tables whose inputs all passed."""
    run_concurrently(
        trial.spark,
        [
            partial(publish_stored_silver, trial, name, trial.folder)
            for name in silver_models
        ],
    )
    results = _test_models(trial, silver_models, rules)

    passed_models = {result.model for result in results if result.status == PASSED}
    buildable_gold = [
        name
        for name, table in GOLD_TABLES.items()
        if passed_models.issuperset(table.reads)
    ]
    if buildable_gold:
        build_gold(trial, buildable_gold, silver=trial)
        results += _test_models(trial, buildable_gold, rules)
    return GateReport(
        (
            *results,
            *(
                ModelResult(name, SKIPPED)
                for name in GOLD_TABLES
                if name not in buildable_gold
            ),
        )
    )


def _test_models(
    trial: Warehouse, models: Sequence[str], rules: Sequence[Rule]
) -> list[ModelResult]:
    results = [
        trial.model(name).selectExpr(
            f"'{name}' AS model", "count(*) AS row_count", "'pass' AS status"
        )
        for name in models
    ]
    if applicable_rules := [rule for rule in rules if rule.model in models]:
        results.append(evaluate(trial, applicable_rules))
    model_stats = (
        union_all(results)
        .groupBy("model")
        .agg(expr("count_if(status = 'fail')"), F.max("row_count"))
    )
    return [
        ModelResult(model, FAILED if failures else PASSED, failures, row_count)
        for model, failures, row_count in sorted(model_stats.collect())
    ]
