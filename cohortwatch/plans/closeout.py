"""Course closeout: publish the final roster, clean logs and monitoring base, with row counts reconciled to the logs."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame

from cohortwatch.course import STANDARD_PROGRAMME, Programme
from cohortwatch.functions.sql import exprs
from cohortwatch.operators.logs import Logs, union_all
from cohortwatch.operators.rules import (
    STUDENT_ERROR_RULES,
    content_error_rules,
    build_roster_lookup,
)
from cohortwatch.operators.skew import lookup_join
from cohortwatch.plans.exports import export_base
from cohortwatch.plans.monitoring import build_monitoring_base
from cohortwatch.plans.roster import merge_forms_into_roster, with_survey_flags
from cohortwatch.sources.folders import section, write_table


class CloseoutResult(NamedTuple):
    """The final base, and the quarantined log rows with their `reason` and occurrence count, `n_rows`."""

    base: DataFrame
    quarantine: DataFrame


def close_course(
    roster: DataFrame,
    forms: DataFrame,
    submissions: DataFrame,
    logs: Logs,
    out_dir: str,
    programme: Programme = STANDARD_PROGRAMME,
) -> CloseoutResult:
    """Merge forms and surveys into the roster, validate and deduplicate events, and publish the monitoring base.

    Writes the `roster`, `events` and `base` tables and the `bm` CSV export to `out_dir`. Each output depends
    only on the inputs and overwrites the previous version, so reruns are idempotent. The base is published
    only if the clean and quarantined row counts add up to the row count of each log.
    """
    final_roster = with_survey_flags(
        merge_forms_into_roster(roster, forms), submissions
    ).drop("inicial_at", "final_at", "changed")
    final_roster = write_table(final_roster, f"{out_dir}/roster")
    input_events = logs.typed().stacked()
    events = write_table(
        _sorted_out(input_events, final_roster, programme),
        f"{out_dir}/events",
        ["section", "kind"],
    )

    signed_counts = union_all(
        [
            events.select("kind", "n_rows"),
            input_events.selectExpr("kind", "-1L AS n_rows"),
        ]
    )
    for kind, count_diff in signed_counts.groupBy("kind").sum("n_rows").collect():
        if count_diff:
            raise RuntimeError(
                f"The kept and quarantined {kind} rows differ from the log by {count_diff}"
            )

    clean_logs = Logs.unstacked(events.where("section = 'clean'"))
    base = write_table(
        build_monitoring_base(
            final_roster, clean_logs, None, *programme.totals.values()
        ),
        f"{out_dir}/base",
    )
    export_base(base, f"{out_dir}/bm")
    return CloseoutResult(base, events.where("section = 'quarantine'").drop("section"))


def _sorted_out(
    arrived: DataFrame, roster: DataFrame, programme: Programme
) -> DataFrame:
    """Deduplicate events and tag each with its first error, if any. A valid event's duplicates get a separate row."""
    error_rules = STUDENT_ERROR_RULES | content_error_rules(programme)
    error_cases = " ".join(
        f"WHEN {condition} THEN '{name}'" for name, condition in error_rules.items()
    )
    events = arrived.groupBy(*arrived.columns).agg(*exprs("count(*) AS copies"))
    reason_counts_expr = "stack(2, fault, IF(fault IS NULL, 1, copies), 'surplus_copy', IF(fault IS NULL, copies - 1, 0))"
    return (
        lookup_join(
            events, build_roster_lookup(roster), ["estudiante_id"], origin=arrived
        )
        .selectExpr("*", f"CASE {error_cases} END AS fault")
        .selectExpr(*arrived.columns, f"{reason_counts_expr} AS (reason, n_rows)")
        .where("n_rows > 0")
        .selectExpr("*", section("reason IS NOT NULL"))
    )
