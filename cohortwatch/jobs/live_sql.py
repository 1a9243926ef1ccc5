"""DuckDB SQL batch queries that compute the final results of `jobs.live` over all events."""

from cohortwatch.jobs.common_sql import EVENTS, student_item_cells, percent
from cohortwatch.jobs.monitoring_sql import BASE_OVERVIEW

STREAM_MONITORING_BASE = BASE_OVERVIEW

STREAM_EVENT_DEDUP = f"""
    SELECT DISTINCT kind, evento_id, estudiante_id, item_num, timestamp AS event_time, recibido,
           id IS NOT NULL AS on_roster, username
    FROM {EVENTS} LEFT JOIN estudiantes ON id = estudiante_id"""

STREAM_ITEM_PARTICIPATION = f"""
    SELECT kind, item_num, count(*) AS cnt, {percent("cnt", "(SELECT count(*) FROM estudiantes)")} AS pct,
           count(DISTINCT id) AS n_students
    FROM {EVENTS} LEFT JOIN estudiantes ON id = estudiante_id
    WHERE positive AND item_num IS NOT NULL GROUP BY kind, item_num"""

STREAM_SLIDING_ACTIVITY = f"""
    SELECT time_bucket(INTERVAL 6 HOUR, timestamp) - to_hours(back) AS window_start,
           count(*) FILTER (kind = 'sesion') AS n_sessions, count(*) FILTER (tipo_asistencia = 'EN VIVO') AS n_live,
           count(*) FILTER (tipo_asistencia = 'GRABACIÓN') AS n_recorded,
           count(*) FILTER (kind = 'trabajo') AS n_submissions
    FROM (SELECT DISTINCT * FROM {EVENTS} WHERE timestamp IS NOT NULL), range(0, 24, 6) r(back)
    GROUP BY ALL"""

STREAM_STUDY_VISITS = f"""
    WITH moments AS (
        SELECT estudiante_id, timestamp, count(DISTINCT evento_id) FILTER (kind = 'sesion') AS sessions,
               count(DISTINCT evento_id) FILTER (kind = 'trabajo') AS submissions,
               lag(timestamp) OVER (PARTITION BY estudiante_id ORDER BY timestamp) AS previous
        FROM {EVENTS} WHERE estudiante_id IS NOT NULL AND timestamp IS NOT NULL GROUP BY estudiante_id, timestamp
    )
    SELECT estudiante_id, min(timestamp) AS visit_start, max(timestamp) AS visit_end,
           sum(sessions)::BIGINT AS n_sessions, sum(submissions)::BIGINT AS n_submissions
    FROM (
        SELECT *, sum(if(timestamp > previous + INTERVAL 30 MINUTE, 1, 0))
                      OVER (PARTITION BY estudiante_id ORDER BY timestamp) AS visit
        FROM moments)
    GROUP BY estudiante_id, visit"""

STREAM_ATTENDANCE_TO_SUBMISSION = f"""
    SELECT estudiante_id, item_num, min(timestamp) FILTER (kind = 'sesion') AS attended_at,
           min(timestamp) FILTER (kind = 'trabajo') AS submitted_at,
           CASE WHEN submitted_at IS NULL THEN 'attended_only'
                WHEN attended_at IS NULL THEN 'submitted_only'
                WHEN submitted_at BETWEEN attended_at AND attended_at + INTERVAL 48 HOUR THEN 'prompt'
                WHEN submitted_at > attended_at THEN 'slow'
                ELSE 'submitted_first' END AS outcome
    FROM {EVENTS}
    WHERE estudiante_id IS NOT NULL AND timestamp IS NOT NULL AND item_num BETWEEN 1 AND 10
          AND (valid OR kind = 'trabajo')
    GROUP BY estudiante_id, item_num"""

STREAM_INACTIVITY_ALERTS = f"""
    SELECT estudiante_id, timestamp AS last_seen, timestamp + INTERVAL 168 HOUR AS alert_at,
           lead(timestamp) OVER (PARTITION BY estudiante_id ORDER BY timestamp) AS returned_at
    FROM (SELECT DISTINCT estudiante_id, timestamp FROM {EVENTS} JOIN estudiantes ON id = estudiante_id)
    WHERE timestamp IS NOT NULL
    QUALIFY coalesce(returned_at, (SELECT max(timestamp) FROM {EVENTS})) > alert_at"""

STREAM_SCORE_MILESTONES = f"""
    SELECT id AS estudiante_id, milestone, min(first_at) AS reached_at, min(total)::INT AS points
    FROM (
        SELECT id, first_at, sum(if(kind = 'sesion', 4, 5)) OVER (PARTITION BY id ORDER BY first_at) AS total
        FROM {student_item_cells(f"(SELECT * FROM {EVENTS} WHERE timestamp IS NOT NULL)")} WHERE done
    ) JOIN (VALUES (25), (50), (75)) m(milestone) ON total >= milestone
    GROUP BY id, milestone"""

STREAM_DAILY_CLOSE = f"""
    SELECT kind, event_date, closed_at, count(*) FILTER (on_time) AS n_events,
           count(*) FILTER (on_time AND valid) AS n_positive,
           count(DISTINCT estudiante_id) FILTER (on_time) AS n_students, count(*) FILTER (NOT on_time) AS n_late
    FROM (
        SELECT DISTINCT *, timestamp::DATE AS event_date, event_date + INTERVAL 8 DAY AS closed_at,
               recibido < closed_at AS on_time
        FROM {EVENTS})
    WHERE closed_at <= (SELECT max(recibido) FROM {EVENTS}) GROUP BY kind, event_date, closed_at"""
