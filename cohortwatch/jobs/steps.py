"""Standalone jobs for each intermediate step of a base or report, for tracing a metric back to its source rows."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from cohortwatch.course import (
    ASSIGNMENTS,
    PERSONAL_COLUMNS,
    SESSIONS,
    STANDARD_PROGRAMME,
    TRACKS,
    Track,
)
from cohortwatch.functions.scoring import (
    cell_is_done,
    count_done_cells,
    scaled_completion_ratio,
)
from cohortwatch.functions.sql import exprs, map_lookup
from cohortwatch.functions.times import format_iso_time, parse_iso_time
from cohortwatch.jobs.common import EARLY_REVIEW, resolve_output_dir, roster_and_logs
from cohortwatch.operators import grids, sizes
from cohortwatch.operators.columns import reorder_columns, stringify_arrays
from cohortwatch.operators.labels import count_distinct_items
from cohortwatch.operators.logs import IS_SESSION, IS_SUBMISSION, Logs, union_all
from cohortwatch.operators.pivots import pivot_cells, pivot_details
from cohortwatch.operators.summaries import (
    COUNTS_AND_RATES,
    summarise_log,
    summarise_students,
)
from cohortwatch.operators.tallies import join_to_roster
from cohortwatch.plans.monitoring import (
    select_base_roster_columns,
    build_monitoring_base,
)
from cohortwatch.reports import participation, quality
from cohortwatch.sources.csv_files import read_export, write_csv
from cohortwatch.sources.tables import CourseTables

PER_STAGE = ("escenario",)


def _logs(spark: SparkSession, data_dir: str) -> Logs:
    return CourseTables(spark, data_dir).logs()


def _load_dense_logs(spark: SparkSession, data_dir: str) -> Logs:
    return CourseTables(spark, data_dir).stage_logs().typed(legacy=True)


def _build_standard_base(
    spark: SparkSession, data_dir: str, cutoff: date | None = None
) -> DataFrame:
    return build_monitoring_base(
        *roster_and_logs(spark, data_dir), cutoff, *STANDARD_PROGRAMME.totals.values()
    )


def _build_participation_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return participation.participation_report(*roster_and_logs(spark, data_dir))


def _summarise_sparse_log(
    spark: SparkSession, data_dir: str, track: Track
) -> DataFrame:
    log_df = CourseTables(spark, data_dir).table(track.log_name)
    return summarise_log(log_df, track, sizes.highest_item(log_df, track).first().total)


def _summarise_dense_log(logs: Logs, track: Track) -> DataFrame:
    total_expr = map_lookup("escenario", count_distinct_items(logs)[track], default="0")
    return summarise_log(logs.of(track), track, total_expr, dense=True, by=PER_STAGE)


def _pivot_detail_cells(logs: Logs, track: Track) -> DataFrame:
    return pivot_details(
        logs.of(track), track, sizes.collect_items(logs)[track], by=PER_STAGE
    )


def _explode_pending_items(base: DataFrame, track: Track) -> DataFrame:
    return base.selectExpr(
        "id", f"posexplode({track.pending_column}) AS (place, item_name)"
    )


# Input preparation


def csv_sink(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the attendance log as CSV and read it back."""
    log_df = CourseTables(spark, data_dir).sessions()
    output_path = resolve_output_dir(spark, out_dir, "log-csv")
    write_csv(log_df, output_path)
    return read_export(spark, output_path, log_df.schema)


def drop_by_prefix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the roster columns used in a base, dropping the sign-up answers."""
    return select_base_roster_columns(CourseTables(spark, data_dir).roster())


def select_rename(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union both logs under a common schema."""
    return _logs(spark, data_dir).stacked()


def normalize_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast the legacy logs to their declared types and drop unexpected columns."""
    return _load_dense_logs(spark, data_dir).stacked()


def parse_timestamp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each legacy attendance row's raw timestamp and its parsed value, which is null if parsing fails."""
    sessions = CourseTables(spark, data_dir).stage_logs().sessions
    return sessions.selectExpr(
        "evento_id",
        "timestamp AS time_text",
        f"{parse_iso_time('timestamp')} AS event_time",
    )


def format_timestamp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each attendance row's timestamp as the ISO string used in exports."""
    sessions = CourseTables(spark, data_dir).sessions()
    return sessions.selectExpr(
        "evento_id", f"{format_iso_time('timestamp')} AS time_text"
    )


def cutoff_filter(
    spark: SparkSession, data_dir: str, cutoff: date | str = EARLY_REVIEW
) -> DataFrame:
    """Filter both logs to events before the cutoff."""
    return _logs(spark, data_dir).before(cutoff).stacked()


def positive_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter absences and undelivered assignments out of the logs."""
    return _logs(spark, data_dir).positive().stacked()


# Programme size


def totals_by_max(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each log's maximum item number, used as the programme size in a monitoring base."""
    return union_all(_logs(spark, data_dir).map(sizes.highest_item))


def distinct_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sorted distinct items in each legacy stage."""
    return sizes.distinct_items(_load_dense_logs(spark, data_dir), PER_STAGE).orderBy(
        *PER_STAGE, "kind", "item_num"
    )


def totals_by_distinct(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct items by legacy stage and kind, giving the programme size for each stage's detailed base."""
    items_df = sizes.distinct_items(_load_dense_logs(spark, data_dir), PER_STAGE)
    return items_df.groupBy(*PER_STAGE, "kind").agg(*exprs("count(*) AS total"))


# Student-item cells


def roster_item_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the Cartesian product of roster students and programme sessions."""
    return grids.build_item_grid(
        CourseTables(spark, data_dir).roster(), SESSIONS, STANDARD_PROGRAMME.sessions
    )


def densify_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Densify the attendance log over the programme's sessions, adding a null-filled row for each missing cell."""
    tables = CourseTables(spark, data_dir)
    return grids.densify(
        tables.roster(), tables.sessions(), SESSIONS, STANDARD_PROGRAMME.sessions
    )


def fill_defaults(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rows of `densify_sessions` with null statuses defaulted to absent."""
    tables = CourseTables(spark, data_dir)
    return grids.attendance_grid(
        tables.roster(), tables.sessions(), STANDARD_PROGRAMME.sessions
    )


def densify_assignments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Densify the submission log over the programme's assignments, filling missing cells with 0."""
    tables = CourseTables(spark, data_dir)
    return grids.delivery_grid(
        tables.roster(), tables.assignments(), STANDARD_PROGRAMME.assignments
    )


def pivot_sessions(
    spark: SparkSession, data_dir: str, sessions: int | None = None
) -> DataFrame:
    """Pivot to one status column per session, up to `sessions` (default: the highest number in the log)."""
    roster, logs = roster_and_logs(spark, data_dir)
    return pivot_cells(
        roster,
        logs.sessions,
        SESSIONS,
        *sizes.resolve_programme_and_items(logs, sessions, 0),
    )


def pivot_assignments(
    spark: SparkSession, data_dir: str, assignments: int | None = None
) -> DataFrame:
    """Pivot to one 0/1 column per assignment, up to `assignments` (default: the highest number in the log)."""
    roster, logs = roster_and_logs(spark, data_dir)
    return pivot_cells(
        roster,
        logs.assignments,
        ASSIGNMENTS,
        *sizes.resolve_programme_and_items(logs, 0, assignments),
    )


def default_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the base rows for students missing from both logs, with default cell values and null summaries."""
    inactive_predicate = " AND ".join(
        f"{track.count_column} IS NULL" for track in TRACKS
    )
    return stringify_arrays(
        _build_standard_base(spark, data_dir).where(inactive_predicate)
    )


def pivot_sessions_detail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot each legacy stage to a status column and a timestamp column per session."""
    return _pivot_detail_cells(_load_dense_logs(spark, data_dir), SESSIONS)


def pivot_assignments_detail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot each legacy stage to a delivery flag column and a timestamp column per assignment."""
    return _pivot_detail_cells(_load_dense_logs(spark, data_dir), ASSIGNMENTS)


# Summaries


def session_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the attendance log into counts, a rate and an activity span per account."""
    return _summarise_sparse_log(spark, data_dir, SESSIONS)


def assignment_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the submission log into a count, a rate and an activity span per account."""
    return _summarise_sparse_log(spark, data_dir, ASSIGNMENTS)


def session_summary_dense(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the session summary for each legacy stage, without counting absences."""
    return _summarise_dense_log(_load_dense_logs(spark, data_dir), SESSIONS)


def assignment_summary_dense(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the assignment summary for each legacy stage, without counting undelivered assignments."""
    return _summarise_dense_log(_load_dense_logs(spark, data_dir), ASSIGNMENTS)


def merge_summaries(
    spark: SparkSession, data_dir: str, cutoff: date | str = EARLY_REVIEW
) -> DataFrame:
    """Return session and assignment summaries for each account active in either log before the cutoff."""
    return summarise_students(_logs(spark, data_dir).before(cutoff))


def percent_of_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each account's rows as percentages of the programme's size."""
    return summarise_students(_logs(spark, data_dir)).select(
        "estudiante_id", *(track.rate_column for track in TRACKS)
    )


def activity_span(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each account's earliest and latest timestamps across both logs."""
    summaries_df = summarise_students(_logs(spark, data_dir), STANDARD_PROGRAMME)
    return summaries_df.select("estudiante_id", "primera_actividad", "ultima_actividad")


def roster_enrich(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join the roster to the student summaries, leaving nulls for inactive students."""
    roster, logs = roster_and_logs(spark, data_dir)
    return join_to_roster(
        select_base_roster_columns(roster), summarise_students(logs, STANDARD_PROGRAMME)
    )


def order_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reorder the columns of `roster_enrich` to match a base: personal data first, metrics last."""
    return reorder_columns(
        roster_enrich(spark, data_dir),
        PERSONAL_COLUMNS,
        (*COUNTS_AND_RATES, "ultima_actividad"),
    )


# Score and pending items


def completion_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one completion flag column per item for each student."""
    item_columns = [
        (track, column)
        for track in TRACKS
        for column in STANDARD_PROGRAMME.item_names(track)
    ]
    flag_exprs = [
        f"{cell_is_done(track, column)} AS {column}" for track, column in item_columns
    ]
    return _build_standard_base(spark, data_dir).selectExpr("id", *flag_exprs)


def completion_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each student's session and assignment completion ratios."""
    ratio_exprs = [
        f"{scaled_completion_ratio(count_done_cells(track, STANDARD_PROGRAMME), total)} AS ratio_{track.kind}"
        for track, total in STANDARD_PROGRAMME.totals.items()
    ]
    return _build_standard_base(spark, data_dir).selectExpr("id", *ratio_exprs)


def completion_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each student's completion score."""
    return _build_standard_base(spark, data_dir).select("id", "complecion_min")


def pending_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per student and unattended session."""
    return _explode_pending_items(_build_standard_base(spark, data_dir), SESSIONS)


def pending_assignments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per student and undelivered assignment."""
    return _explode_pending_items(_build_standard_base(spark, data_dir), ASSIGNMENTS)


def join_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each student's pending item arrays as the delimited strings used in exports."""
    return stringify_arrays(
        _build_standard_base(spark, data_dir).select(
            "id", *(track.pending_column for track in TRACKS)
        )
    )


# Report metrics


def attendance_by_session(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each session's attended rows as a count and as a percentage of the roster size."""
    return (
        _build_participation_report(spark, data_dir)
        .where(IS_SESSION)
        .selectExpr("item_num AS sesion_num", "cnt", "pct")
    )


def delivery_by_assignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each assignment's delivered rows as a count and as a percentage of the roster size."""
    return (
        _build_participation_report(spark, data_dir)
        .where(IS_SUBMISSION)
        .selectExpr("item_num AS trabajo_num", "cnt", "pct")
    )


def sort_by_item(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return total and positive row counts per item, sorted by kind and item number."""
    return participation.item_counts(_logs(spark, data_dir)).orderBy("kind", "item_num")


def rate_bar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each item's rate as the formatted percentage and bar shown in reports."""
    return _build_participation_report(spark, data_dir).select(
        "kind", "item_num", "pct_text", "bar"
    )


def cohort_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean attendance and delivery rates over the monitoring base."""
    return participation.cohort_means(
        build_monitoring_base(*roster_and_logs(spark, data_dir))
    )


def preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first five students in the wide base."""
    return quality.preview(stringify_arrays(_build_standard_base(spark, data_dir)))
