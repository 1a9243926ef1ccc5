"""DuckDB SQL equivalents of the jobs in `jobs.progress`."""

from cohortwatch.jobs.common_sql import (
    EVENTS,
    MID_COURSE,
    SCENARIO_EVENTS,
    STANDARD_ITEMS,
    student_item_cells,
    events_before,
    common_labels,
    scheduled_time,
    scores,
)
from cohortwatch.jobs.live_sql import STREAM_STUDY_VISITS


def _days_to_mid_course(timestamp_expr: str) -> str:
    return (
        f"((epoch_us({MID_COURSE}) - epoch_us({timestamp_expr})) // 86400000000)::INT"
    )


PENDING_REMINDERS = f"""
    SELECT id, item_name, name, email, {scheduled_time("item_num")} AS scheduled_at,
           {_days_to_mid_course("scheduled_at")} AS days_overdue, (count(*) OVER (PARTITION BY id))::INT AS n_pending
    FROM {student_item_cells(events_before(MID_COURSE))} JOIN estudiantes USING (id)
    WHERE NOT done AND scheduled_at < {MID_COURSE}"""

AT_RISK_STUDENTS = f"""
    SELECT id, name, email, if(kind IS NULL, 'never_started', 'gone_quiet') AS reason, timestamp AS ultima_actividad,
           {_days_to_mid_course("timestamp")} AS days_inactive, kind AS last_kind, item_num AS last_item_num
    FROM estudiantes LEFT JOIN {events_before(MID_COURSE)} ON estudiante_id = id
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY timestamp DESC, kind DESC, evento_id DESC) = 1
            AND (timestamp IS NULL OR timestamp < TIMESTAMP '2024-02-19')"""

COMPLETION_OUTLOOK = f"""
    SELECT id, score::DOUBLE AS score, (score + survey + upcoming)::DOUBLE AS score_if_keeping_up,
           (score + survey + untouched)::DOUBLE AS score_if_catching_up,
           CASE WHEN score_if_catching_up < 70 THEN 'out_of_reach' WHEN score_if_keeping_up < 70 THEN 'catch_up'
                WHEN score < 70 THEN 'keep_up' ELSE 'passed' END AS outlook
    FROM {scores(events_before(MID_COURSE))}
    JOIN (SELECT id, if(encuesta_final = 0, 5, 0) AS survey FROM estudiantes) USING (id)
    JOIN (
        SELECT id, sum(worth) AS untouched, sum(if({scheduled_time("item_num")} < {MID_COURSE}, 0, worth)) AS upcoming
        FROM (SELECT *, if(first_at IS NULL, if(kind = 'sesion', 4, 5), 0) AS worth
              FROM {student_item_cells(events_before(MID_COURSE))})
        GROUP BY id
    ) USING (id)
    WHERE score IS NOT NULL"""

SCORE_RANKING = f"""
    SELECT id, score, rank() OVER (ORDER BY score DESC) AS score_rank,
           dense_rank() OVER (ORDER BY score DESC) AS score_level,
           cume_dist() OVER (ORDER BY score) AS share_at_or_below
    FROM {scores()} WHERE score IS NOT NULL"""

SCORE_DISTRIBUTION = f"""
    SELECT band, count(*) AS n_students, (sum(count(*)) OVER (ORDER BY band DESC))::BIGINT AS n_at_or_above,
           count(*) / sum(count(*)) OVER () AS band_share,
           avg(done_sessions) AS mean_sessions, avg(done_assignments) AS mean_assignments
    FROM (SELECT *, floor(score / 10)::BIGINT * 10 AS band FROM {scores()} WHERE score IS NOT NULL) GROUP BY band"""

SCENARIO_COMPARISON = f"""
    WITH done AS (
        SELECT escenario, estudiante_id, list(kind || item_num) AS items, sum(if(kind = 'sesion', 4, 5)) AS points
        FROM (
            SELECT * FROM {SCENARIO_EVENTS} WHERE item_num BETWEEN 1 AND 10
            QUALIFY row_number() OVER (
                PARTITION BY escenario, kind, estudiante_id, item_num ORDER BY timestamp NULLS LAST, evento_id) = 1)
        WHERE valid OR kind = 'trabajo' GROUP BY ALL
    )
    SELECT l.escenario, id, (coalesce(b.points, 0) + surveys)::BIGINT AS base_score,
           (coalesce(s.points, 0) + surveys)::BIGINT AS scenario_score,
           (coalesce(len(s.items), 0) - coalesce(len(list_intersect(s.items, b.items)), 0))::INT AS items_gained,
           (coalesce(len(b.items), 0) - coalesce(len(list_intersect(s.items, b.items)), 0))::INT AS items_lost
    FROM {common_labels(SCENARIO_EVENTS)} l
    CROSS JOIN (SELECT id, 5 * encuesta_inicial::BIGINT + 5 * encuesta_final::BIGINT AS surveys FROM estudiantes)
    LEFT JOIN done b ON b.estudiante_id = id AND b.escenario = 'base'
    LEFT JOIN done s ON s.estudiante_id = id AND s.escenario = l.escenario
    WHERE l.escenario <> 'base' AND 'base' IN {common_labels(SCENARIO_EVENTS)}"""

ATTENDANCE_STREAKS = f"""
    WITH runs AS (
        SELECT id, done, min(item_num) AS first_session, max(item_num) AS last_session, count(*)::INT AS size
        FROM (SELECT *, item_num - row_number() OVER (PARTITION BY id, done ORDER BY item_num) AS run
              FROM {student_item_cells()} WHERE kind = 'sesion')
        GROUP BY id, done, run
    )
    SELECT id, coalesce(max(size) FILTER (done), 0) AS longest_done,
           first(first_session ORDER BY size DESC, first_session) FILTER (done) AS longest_done_start,
           coalesce(max(size) FILTER (NOT done), 0) AS longest_missed,
           coalesce(max(size) FILTER (NOT done AND last_session = 10), 0) AS trailing_missed,
           greatest(count(*) FILTER (done) - 1, 0)::INT AS comebacks
    FROM runs GROUP BY id"""


def session_transitions(events: str = EVENTS) -> str:
    """Build a subquery pairing each roster student's attendance states in consecutive sessions."""
    return f"""(
        SELECT item_num AS sesion_num, state AS from_state,
               lead(state) OVER (PARTITION BY id ORDER BY item_num) AS to_state
        FROM {student_item_cells(events)} WHERE kind = 'sesion' QUALIFY to_state IS NOT NULL)"""


ATTENDANCE_TRANSITIONS = f"""
    SELECT sesion_num, from_state, to_state, count(*) AS n_students,
           count(*) / sum(count(*)) OVER (PARTITION BY sesion_num, from_state) AS to_share
    FROM {session_transitions()} GROUP BY sesion_num, from_state, to_state"""

ATTENDANCE_PATTERNS = f"""
    SELECT attendance_path, count(*) AS n_students, avg(delivered) AS mean_assignments,
           rank() OVER (ORDER BY count(*) DESC) AS path_rank
    FROM (
        SELECT string_agg(if(state = 'EN VIVO', 'V', state[1]), '' ORDER BY item_num)
                   FILTER (kind = 'sesion') AS attendance_path,
               count(*) FILTER (kind = 'trabajo' AND done) AS delivered
        FROM {student_item_cells()} GROUP BY id)
    GROUP BY attendance_path"""

DELIVERY_BY_ATTENDANCE = f"""
    SELECT item_num, state AS session_state, count(*) AS n_students, count(*) FILTER (delivered) AS n_delivered,
           n_delivered / n_students AS delivery_rate, delivery_rate / nullif(min(overall), 0) AS lift
    FROM (
        SELECT item_num, s.state, t.done AS delivered, avg(t.done::INT) OVER (PARTITION BY item_num) AS overall
        FROM {student_item_cells()} s JOIN {student_item_cells()} t USING (id, item_num) WHERE s.kind = 'sesion' AND t.kind = 'trabajo')
    GROUP BY item_num, state"""

RETENTION_FUNNEL = f"""
    SELECT kind, item_num, count(*) FILTER (done) AS n_done, count(*) FILTER (so_far = item_num) AS n_unbroken,
           count(*) FILTER (done AND so_far = 1) AS n_first, count(*) FILTER (done AND so_far = in_all) AS n_last,
           n_unbroken / nullif(count(*) FILTER (so_far - done::INT = item_num - 1), 0) AS step_rate
    FROM {STANDARD_ITEMS} LEFT JOIN (
        SELECT *, sum(done::INT) OVER (PARTITION BY id, kind ORDER BY item_num) AS so_far,
               sum(done::INT) OVER (PARTITION BY id, kind) AS in_all
        FROM {student_item_cells()}
    ) USING (kind, item_num)
    GROUP BY kind, item_num"""

ITEM_CORRELATION = f"""
    SELECT i.kind || '_' || i.item_num AS item_a, j.kind || '_' || j.item_num AS item_b,
           count(*) FILTER (a.done AND b.done) AS n_both, count(*) FILTER (a.done OR b.done) AS n_either,
           n_both / nullif(n_either, 0) AS jaccard, nullif(corr(a.done::INT, b.done::INT), 'NaN') AS correlation
    FROM {STANDARD_ITEMS} i JOIN {STANDARD_ITEMS} j ON (i.kind, i.item_num) < (j.kind, j.item_num)
    LEFT JOIN {student_item_cells()} a ON a.kind = i.kind AND a.item_num = i.item_num
    LEFT JOIN {student_item_cells()} b ON b.kind = j.kind AND b.item_num = j.item_num AND b.id = a.id
    GROUP BY item_a, item_b"""

FREQUENT_PENDING_SETS = f"""
    WITH RECURSIVE engaged AS (
        SELECT id FROM {scores()} WHERE done_sessions + done_assignments >= 10
    ), pending AS MATERIALIZED (
        SELECT id, item_name, item_num + if(kind = 'sesion', 0, 10) AS place
        FROM {student_item_cells()} JOIN engaged USING (id) WHERE NOT done
    ), subsets(id, item_set, set_size, last_place) AS (
        SELECT id, item_name, 1, place FROM pending
        UNION ALL
        SELECT id, item_set || ', ' || item_name, set_size + 1, place
        FROM subsets JOIN pending USING (id) WHERE place > last_place
    )
    SELECT item_set, set_size, count(*) AS n_students, count(*) / (SELECT count(*) FROM engaged) AS support
    FROM subsets GROUP BY item_set, set_size HAVING 20 * count(*) >= (SELECT count(*) FROM engaged)"""

WEEKLY_COHORT_RETENTION = f"""
    WITH weeks AS (
        SELECT id, date_trunc('week', timestamp)::DATE AS monday
        FROM {EVENTS} JOIN estudiantes ON id = estudiante_id WHERE timestamp IS NOT NULL
    ), members AS (
        SELECT id, min(monday) AS cohort_week, count(*) OVER (PARTITION BY min(monday)) AS cohort_size
        FROM weeks GROUP BY id
    )
    SELECT cohort_week, ((monday - cohort_week) // 7)::INT AS week_offset, count(DISTINCT id) AS n_active, cohort_size,
           n_active / cohort_size AS retention
    FROM weeks JOIN members USING (id) GROUP BY cohort_week, week_offset, cohort_size"""

ROLLING_ACTIVE_STUDENTS = f"""
    WITH days AS (
        SELECT DISTINCT estudiante_id AS id, timestamp::DATE AS seen,
               min(timestamp::DATE) OVER (PARTITION BY estudiante_id) AS first_seen
        FROM {EVENTS} WHERE estudiante_id IS NOT NULL AND timestamp IS NOT NULL
    )
    SELECT activity_date, count(DISTINCT id) FILTER (seen = activity_date) AS active_1d,
           count(DISTINCT id) FILTER (seen >= activity_date - 6) AS active_7d,
           count(DISTINCT id) FILTER (first_seen = activity_date) AS n_new, count(DISTINCT id) AS n_so_far
    FROM (SELECT DISTINCT seen AS activity_date FROM days) JOIN days ON seen <= activity_date GROUP BY activity_date"""

ACTIVITY_HEATMAP = f"""
    SELECT *, n_events / sum(n_events) OVER (PARTITION BY channel) AS channel_share
    FROM (
        SELECT if(kind = 'sesion', tipo_asistencia, 'trabajo') AS channel, isodow(timestamp)::INT AS day_of_week,
               hour(timestamp)::INT AS hour_of_day, count(DISTINCT evento_id) AS n_events,
               count(DISTINCT estudiante_id) AS n_students
        FROM {EVENTS} WHERE timestamp IS NOT NULL AND (valid OR kind = 'trabajo') GROUP BY ALL)"""

CONCURRENT_VISITS = f"""
    WITH visits AS MATERIALIZED (SELECT estudiante_id, visit_start, visit_end FROM ({STREAM_STUDY_VISITS})),
    levels AS (
        SELECT instant, count(*) AS level FROM (SELECT DISTINCT visit_start AS instant FROM visits)
        JOIN visits ON instant BETWEEN visit_start AND visit_end GROUP BY instant
    )
    SELECT *,
           (SELECT count(*) - 1 FROM visits o WHERE o.visit_start <= v.visit_end AND v.visit_start <= o.visit_end)
               AS n_overlapping,
           (SELECT max(level) FROM levels WHERE instant BETWEEN v.visit_start AND v.visit_end) AS peak_visits
    FROM visits v"""
