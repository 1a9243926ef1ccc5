"""DuckDB SQL equivalents of the jobs in `jobs.participation`."""

from cohortwatch.jobs.common_sql import (
    ATTENDED,
    COURSE_END,
    COURSE_START,
    EVENTS,
    SCENARIO_EVENTS,
    STAGE_EVENTS,
    STANDARD_ITEMS,
    max_item_numbers,
    percent,
    scheduled_time,
    student_summaries,
    uniform,
)

_ROSTER_SIZE = "(SELECT count(*) FROM estudiantes)"


def _report_sql(events: str, group_keys: str) -> str:
    return f"""
        SELECT *, printf('%5.1f%%', pct) AS pct_text, repeat('█', floor(pct / 5)::INT) AS bar
        FROM (
            SELECT {group_keys}, count(*) FILTER (positive) AS cnt, {percent("cnt", _ROSTER_SIZE)} AS pct
            FROM {events} WHERE item_num IS NOT NULL AND (positive OR kind = 'trabajo') GROUP BY {group_keys})"""


PARTICIPATION_REPORT = _report_sql(EVENTS, "kind, item_num")

PARTICIPATION_REPORT_BY_SCENARIO = _report_sql(
    f"({SCENARIO_EVENTS} UNION ALL {STAGE_EVENTS})", "escenario, kind, item_num"
)

SURVEY_SEGMENT_MEANS = f"""
    SELECT coalesce(a1, 'ALL') AS answer_1, coalesce(a3, 'ALL') AS answer_3, coalesce(domain, 'ALL') AS email_domain,
           count(*) AS n_students, count(estudiante_id) AS n_active,
           avg(pct_asistencia) AS mean_pct_asistencia, avg(pct_entrega) AS mean_pct_entrega
    FROM (
        SELECT id, coalesce(pregunta_1::VARCHAR, 'NONE') AS a1, coalesce(pregunta_3::VARCHAR, 'NONE') AS a3,
               coalesce(nullif(lower(trim(regexp_extract(email, '@([^@]*)$', 1), ' ')), ''), 'NONE') AS domain
        FROM estudiantes
    ) LEFT JOIN {student_summaries(EVENTS, "10", "10")} ON estudiante_id = id
    GROUP BY CUBE (a1, a3, domain) HAVING count(*) > 0"""

STUDENT_SUMMARY = f"SELECT * FROM {student_summaries(EVENTS, *max_item_numbers())}"

ATTENDANCE_GRID = """
    SELECT estudiante_id, sesion_num, coalesce(tipo_asistencia, 'SIN ASISTENCIA') AS tipo_asistencia, evento_id
    FROM (SELECT id AS estudiante_id FROM estudiantes)
    CROSS JOIN (SELECT unnest(range(1, max(sesion_num) + 1))::INT AS sesion_num FROM sesiones)
    LEFT JOIN sesiones USING (estudiante_id, sesion_num)"""

DELIVERY_GRID = """
    SELECT estudiante_id, trabajo_num, (evento_id IS NOT NULL)::TINYINT AS entregado, evento_id
    FROM (SELECT id AS estudiante_id FROM estudiantes)
    CROSS JOIN (SELECT unnest(range(1, max(trabajo_num) + 1))::INT AS trabajo_num FROM trabajos)
    LEFT JOIN trabajos USING (estudiante_id, trabajo_num)"""

EXPECTED_PARTICIPATION = f"""
    SELECT escenario, kind, item_num, cnt, cnt / nullif(students, 0) AS observed,
           least(round(low + (high - low) * exp(-3 * (item_num - 1) / 9), 4) * factor, 1) AS target,
           observed / target AS attainment
    FROM (
        SELECT kind, item_num, count(*) FILTER (positive) AS cnt, {_ROSTER_SIZE} AS students
        FROM {STANDARD_ITEMS} LEFT JOIN {EVENTS} USING (kind, item_num) GROUP BY kind, item_num
    )
    JOIN (VALUES ('sesion', 0.80, 0.27), ('trabajo', 0.60, 0.28)) c(kind, high, low) USING (kind)
    CROSS JOIN (VALUES ('base', 1.0), ('optimista', 1.3), ('pesimista', 0.7)) p(escenario, factor)"""

EXPECTED_PARTICIPATION_BY_STAGE = f"""
    SELECT escenario, kind, item_num, count(*) AS n_rows, count(*) FILTER (positive) AS cnt, cnt / n_rows AS observed,
           least(CASE kind WHEN 'sesion' THEN [0.80, 0.65, 0.55, 0.45, 0.32, 0.30, 0.30, 0.28][item_num]
                           ELSE [0.60, 0.40, 0.32, 0.30][item_num] END
                 * CASE escenario WHEN 'momento_2_optimista' THEN 1.3 WHEN 'momento_2_pesimista' THEN 0.7 ELSE 1 END,
                 1)::DOUBLE AS target,
           observed / target AS attainment
    FROM {STAGE_EVENTS} WHERE item_num BETWEEN 1 AND if(kind = 'sesion', 8, 4) GROUP BY escenario, kind, item_num"""

SAMPLE_BY_ITEM = f"""
    SELECT DISTINCT evento_id, estudiante_id, trabajo_num, entregado, timestamp AS event_time
    FROM trabajos
    WHERE trabajo_num BETWEEN 1 AND 10 AND {uniform("evento_id", "sample")}
          < [0.6, 0.5093, 0.4443, 0.3977, 0.3644, 0.3404, 0.3233, 0.311, 0.3022, 0.2959][trabajo_num]"""

SCHEDULE_ADHERENCE = f"""
    SELECT DISTINCT evento_id, estudiante_id, sesion_num, scheduled_at, window_start, window_end,
           epoch_us(timestamp) - epoch_us(scheduled_at) AS offset_micros,
           timestamp BETWEEN window_start AND window_end AS in_window
    FROM sesiones LEFT JOIN (
        SELECT n, {scheduled_time("n")} AS scheduled_at,
               greatest(scheduled_at - INTERVAL 2 DAY, {COURSE_START}) AS window_start,
               least(scheduled_at + INTERVAL 2 DAY, {COURSE_END}) AS window_end
        FROM range(1, 11) r(n)
    ) ON n = sesion_num"""


def _attended_sql(session_column: str) -> str:
    return f"""CASE WHEN {session_column} IS NOT NULL THEN EXISTS (
        SELECT 1 FROM sesiones_momento s
        WHERE s.escenario = t.escenario AND s.estudiante_id = t.estudiante_id AND sesion_num = {session_column}
              AND tipo_asistencia <> 'SIN ASISTENCIA') END"""


ASSIGNMENT_SLOTS = f"""
    SELECT DISTINCT evento_id, escenario, estudiante_id, trabajo_num, entregado, spread_session, paired_session,
           {_attended_sql("spread_session")} AS attended_spread, {_attended_sql("paired_session")} AS attended_paired
    FROM trabajos_momento t
    LEFT JOIN (VALUES (1, 1, 2), (2, 3, 4), (3, 5, 6), (4, 8, 8)) v(n, spread_session, paired_session)
           ON n = trabajo_num"""

SUBMISSION_LAST_SESSION = f"""
    SELECT t.evento_id, t.estudiante_id, trabajo_num, s.evento_id AS session_event, sesion_num, tipo_asistencia,
           epoch_us(t.timestamp) - epoch_us(s.timestamp) AS gap_micros
    FROM trabajos t
    LEFT JOIN (SELECT * FROM sesiones WHERE tipo_asistencia IN {ATTENDED}) s
           ON s.estudiante_id = t.estudiante_id AND s.timestamp <= t.timestamp
    QUALIFY row_number() OVER (PARTITION BY t.evento_id ORDER BY s.timestamp DESC, s.evento_id DESC) = 1"""

SUBMISSION_DELAY_PERCENTILES = f"""
    SELECT trabajo_num, count(*) AS n_students, count(*) FILTER (delay > 172800000000) AS n_late,
           min(delay) FILTER (100 * reached >= 50 * size) AS p50_micros,
           min(delay) FILTER (100 * reached >= 90 * size) AS p90_micros,
           min(delay) FILTER (100 * reached >= 99 * size) AS p99_micros
    FROM (
        SELECT *, count(*) OVER (PARTITION BY trabajo_num ORDER BY delay) AS reached,
               count(*) OVER (PARTITION BY trabajo_num) AS size
        FROM (
            SELECT trabajo_num, epoch_us(min(timestamp)) - epoch_us({scheduled_time("trabajo_num")}) AS delay
            FROM trabajos WHERE estudiante_id IS NOT NULL AND timestamp IS NOT NULL AND trabajo_num BETWEEN 1 AND 10
            GROUP BY trabajo_num, estudiante_id))
    GROUP BY trabajo_num"""
