"""Resolution of each scenario's pair of logs by its current or legacy label."""

from __future__ import annotations

import logging
import operator
from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from cohortwatch.functions.sql import map_lookup
from cohortwatch.operators.columns import with_exprs
from cohortwatch.operators.labels import LabelledLogs
from cohortwatch.runtime import run_in_parallel, literal_table
from cohortwatch.sources.tables import CourseData, CourseTables

logger = logging.getLogger(__name__)

# The scenarios of a course, and the progress stages of the legacy dense layout.
SCENARIO_LABELS = ("base", "optimista", "pesimista", "ordenado")
STAGE_LABELS = (
    "momento_0_inicio",
    "momento_1_medio",
    "momento_2_final",
    "momento_2_optimista",
    "momento_2_pesimista",
    "momento_2_ordenado",
)

EVENT_SCHEMA = """escenario string, source_label string, kind string, evento_id string, estudiante_id bigint,
                  item_num int, tipo_asistencia string, entregado boolean, event_time timestamp_ntz"""


def legacy_label(label: str) -> str:
    """Return a scenario's label in the legacy layout, which is the label of its final stage."""
    return f"momento_2_{'final' if label == 'base' else label}"


@dataclass(frozen=True)
class Scenarios:
    """The resolved sparse logs per label, and the labels that fell back to legacy logs or were skipped."""

    logs: LabelledLogs
    fell_back: list[str]
    skipped: list[str]

    def events(self, spark: SparkSession) -> DataFrame:
        """Union all resolved logs into one DataFrame, with both the requested label and the source label."""
        if not self.logs:
            return literal_table(spark, [], EVENT_SCHEMA)
        source_label = map_lookup(
            "escenario",
            {label: legacy_label(label) for label in self.fell_back},
            "escenario",
        )
        return self.logs.pooled.stacked().selectExpr(
            "escenario",
            f"{source_label} AS source_label",
            *(
                "kind",
                "evento_id",
                "estudiante_id",
                "item_num",
                "tipo_asistencia",
                "entregado",
            ),
            "timestamp AS event_time",
        )


def resolve_scenarios(
    course: CourseData, labels: Sequence[str] = SCENARIO_LABELS
) -> Scenarios:
    """Resolve each label to its current log pair, falling back to the legacy pair. Skip it if neither is complete.

    Legacy logs are dense, so only their positive rows are kept: the monitoring base would otherwise count
    every logged absence as attendance.
    """
    current_logs, legacy_logs = _load_current_and_legacy_logs(course, labels)
    missing = [label for label in labels if label not in current_logs]
    fallbacks = [label for label in missing if legacy_label(label) in legacy_logs]
    skipped = [label for label in missing if label not in fallbacks]

    for label in fallbacks:
        logger.warning(
            "Scenario %s lacks a log; using the legacy logs %s",
            label,
            legacy_label(label),
        )
    for label in skipped:
        logger.warning("Scenario %s is skipped: it has no complete pair of logs", label)
    relabel = {
        "escenario": map_lookup(
            "escenario",
            {legacy_label(label): label for label in fallbacks},
            "escenario",
        )
    }
    sparse_parts = [
        part.positive().map(lambda log, track: with_exprs(log, relabel))
        for part in legacy_logs.parts
    ]
    resolved = [label for label in labels if label not in skipped]
    return Scenarios(
        LabelledLogs(resolved, [*current_logs.parts, *sparse_parts]), fallbacks, skipped
    )


def _load_current_and_legacy_logs(
    course: CourseData, labels: Sequence[str]
) -> tuple[LabelledLogs, LabelledLogs]:
    """Load the current logs for `labels`, and the legacy logs for any label without current ones."""
    if isinstance(course, CourseTables) and course.has_stage_logs():
        # Finding the labels in a table requires a scan, so scan both layouts concurrently.
        loaders = partial(course.sparse_pairs, labels), partial(
            course.dense_pairs, map(legacy_label, labels)
        )
        current_logs, all_legacy_logs = run_in_parallel(
            course.spark, operator.call, loaders
        )
        get_legacy_logs = all_legacy_logs.only
    else:
        current_logs, get_legacy_logs = course.sparse_pairs(labels), course.dense_pairs
    legacy_labels = [
        legacy_label(label) for label in labels if label not in current_logs
    ]
    return current_logs, (
        get_legacy_logs(legacy_labels) if legacy_labels else LabelledLogs([], [])
    )
