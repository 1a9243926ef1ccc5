"""Maintenance jobs for the persisted tables: events, monitoring base, roster and snapshots."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from cohortwatch.course import STANDARD_PROGRAMME, SURVEY_FLAGS, Programme
from cohortwatch.functions.sql import literal, map_lookup
from cohortwatch.functions.times import parse_cutoff
from cohortwatch.jobs.common import (
    EARLY_REVIEW,
    MID_COURSE,
    base_overview,
    resolve_output_dir,
    roster_and_logs,
    cast_scores_to_integer,
)
from cohortwatch.operators.columns import reorder_columns, stringify_arrays
from cohortwatch.operators.logs import union_all
from cohortwatch.operators.tallies import Measure, join_to_roster, tally
from cohortwatch.plans import ledger, snapshots
from cohortwatch.plans.arrivals import BatchJournal
from cohortwatch.plans.audiences import ParticipantSets, standard_audiences
from cohortwatch.plans.closeout import close_course
from cohortwatch.plans.event_store import EventStore
from cohortwatch.plans.history import CourseHistory
from cohortwatch.plans.monitoring import compact_base
from cohortwatch.plans.roster import StoredRoster, derive_handles, get_latest_forms
from cohortwatch.plans.stored_base import StoredBase
from cohortwatch.runtime import run_in_parallel, materialize
from cohortwatch.sources.folders import write_table
from cohortwatch.sources.tables import CourseTables


def event_store_merge(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    programme: Programme = STANDARD_PROGRAMME,
) -> DataFrame:
    """Merge each monthly batch into the clean event table, quarantining invalid rows, and return both sets of rows."""
    store = EventStore(spark, resolve_output_dir(spark, out_dir, "events"), programme)
    store.catch_up(CourseTables(spark, data_dir))
    return store.read()


def monitoring_incremental_refresh(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    programme: Programme = STANDARD_PROGRAMME,
) -> DataFrame:
    """Incrementally merge each monthly batch into the stored monitoring base and return its key metrics."""
    return base_overview(
        _refresh_base(CourseTables(spark, data_dir), out_dir, programme).read()
    )


def withdrawal_review(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    programme: Programme = STANDARD_PROGRAMME,
) -> DataFrame:
    """Return the stored progress of each student requesting withdrawal, so that a tutor can call them first."""
    tables = CourseTables(spark, data_dir)
    withdrawals = (
        get_latest_forms(tables.forms())
        .where("form.baja")
        .selectExpr("id", "form.rank.enviado AS withdrew_at")
    )
    withdrawals = materialize(withdrawals, "withdrawals")
    progress = base_overview(
        _refresh_base(tables, out_dir, programme).read(withdrawals)
    )
    return withdrawals.join(progress, "id").selectExpr(
        "*", "(ultima_actividad > withdrew_at) IS TRUE AS active_since"
    )


def review_date_bases(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    cutoffs: Sequence[date | str | None] = (EARLY_REVIEW, MID_COURSE, None),
) -> DataFrame:
    """Update the course history, bucketed by student, and return the base as of each cutoff (None means current)."""
    history = CourseHistory(spark, resolve_output_dir(spark, out_dir, "history"))
    history.catch_up(CourseTables(spark, data_dir))

    def build_base_as_of(cutoff: date | str | None) -> DataFrame:
        cutoff_sql = "NULL" if cutoff is None else literal(parse_cutoff(cutoff))
        return compact_base(history.base(cutoff)).selectExpr(
            f"CAST({cutoff_sql} AS DATE) AS cutoff", "*"
        )

    return union_all(run_in_parallel(spark, build_base_as_of, cutoffs))


def account_handles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive a display name, username and email for every sign-up form."""
    return derive_handles(CourseTables(spark, data_dir).forms())


def roster_upsert(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Apply the sign-up, correction and withdrawal forms to the stored roster and return the updated roster."""
    tables = CourseTables(spark, data_dir)
    roster = StoredRoster(
        resolve_output_dir(spark, out_dir, "roster"), tables.roster(), follow=True
    )
    roster.apply_forms(tables.forms())
    return roster.read()


def survey_flags_merge(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Merge survey submissions into the stored roster and return each student's flags and whether they changed."""
    tables = CourseTables(spark, data_dir)
    roster = StoredRoster(
        resolve_output_dir(spark, out_dir, "roster"), tables.roster(), follow=True
    )
    roster.merge_surveys(tables.survey_submissions())
    return roster.survey_flags()


def weekly_monitoring_snapshots(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    cutoff: date | str | None = None,
) -> DataFrame:
    """Snapshot student progress for each Monday of the course, or recompute one cutoff, and return all snapshots."""
    cutoffs = None if cutoff is None else [parse_cutoff(cutoff)]
    weekly_snapshots = snapshots.build_weekly_snapshots(
        *roster_and_logs(spark, data_dir), cutoffs=cutoffs
    )
    stored_snapshots = snapshots.write_snapshots(
        weekly_snapshots, resolve_output_dir(spark, out_dir, "snapshots")
    )
    return cast_scores_to_integer(stored_snapshots, "score", "score_change")


def progress_snapshot(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the logs filtered to 20%, 50% and 100% of the programme and return each account's activity per stage."""
    stages = snapshots.write_stages(
        CourseTables(spark, data_dir).logs(),
        resolve_output_dir(spark, out_dir, "stages"),
    )
    limits = {
        stage: snapshots.stage_limit(stage, STANDARD_PROGRAMME.sessions)
        for stage in stages
    }
    activity = snapshots.summarise_stage_activity(stages).selectExpr(
        "*", f"{map_lookup('momento', limits)} AS item_limit"
    )
    return reorder_columns(activity, ["momento", "estudiante_id", "item_limit"])


def credit_ledger(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write a ledger of when each item was credited or revoked, so that tutors can explain any score change."""
    changes = ledger.build_credit_ledger(*roster_and_logs(spark, data_dir))
    changes = cast_scores_to_integer(
        changes, "points_change", "points_after", data_type="int"
    )
    return write_table(changes, resolve_output_dir(spark, out_dir, "ledger"))


def course_closeout(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Publish the final base from the updated roster and clean logs, and return it with quarantined row counts."""
    tables = CourseTables(spark, data_dir)
    output_path = resolve_output_dir(spark, out_dir, "closeout")
    closeout = close_course(
        tables.roster(),
        tables.forms(),
        tables.survey_submissions(),
        tables.logs(),
        output_path,
    )
    quarantine_counts = tally(
        closeout.quarantine, [Measure("n_set_aside", "sum", "n_rows")]
    )
    metrics = join_to_roster(closeout.base, quarantine_counts).selectExpr(
        "id",
        *SURVEY_FLAGS,
        "sesiones_asistidas",
        "trabajos_entregados",
        "coalesce(n_set_aside, 0) AS n_set_aside",
        "ultima_actividad",
        "complecion_min",
        "concat(sesiones_no_vistas, trabajos_no_avalados) AS pending_items",
    )
    return stringify_arrays(metrics)


def outreach_audiences(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    programme: Programme = STANDARD_PROGRAMME,
) -> DataFrame:
    """Merge the logs into the stored per-item participant sets and build the tutors' mailing audiences from them."""
    tables = CourseTables(spark, data_dir)
    participants = ParticipantSets(
        spark, resolve_output_dir(spark, out_dir, "participants"), programme
    )
    participants.catch_up(tables)
    return participants.draw(standard_audiences(programme), tables.roster())


def _refresh_base(
    tables: CourseTables, out_dir: str | None, programme: Programme
) -> StoredBase:
    size_suffix = "x".join(map(str, programme.totals.values()))
    output_path = resolve_output_dir(
        tables.spark, out_dir, f"stored-base-{size_suffix}"
    )
    base = StoredBase(f"{output_path}/base", tables.roster(), programme)
    base.catch_up(tables, BatchJournal(tables.spark, f"{output_path}/journal"))
    return base
