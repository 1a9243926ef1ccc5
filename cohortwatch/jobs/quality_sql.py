"""DuckDB SQL equivalents of the jobs in `jobs.quality`."""

from cohortwatch.course import ASSIGNMENTS, ROSTER_TYPES, SESSIONS
from cohortwatch.jobs.common_sql import (
    COURSE_END,
    COURSE_START,
    EARLY_REVIEW,
    EVENTS,
    STAGE_EVENTS,
    student_item_cells,
    events_before,
    scores,
)

_PROFILED_SCHEMAS = {
    "estudiantes": ROSTER_TYPES,
    "sesiones": SESSIONS.log_types | {"recibido": "timestamp_ntz"},
    "trabajos": ASSIGNMENTS.log_types | {"recibido": "timestamp_ntz"},
}

TABLE_PROFILE = " UNION ALL ".join(
    f"""SELECT '{table}' AS table_name, '{column}' AS column_name, {ordinal} AS ordinal, '{data_type}' AS data_type,
               count(*) AS n_rows, {len(schema)} AS n_columns, count(*) - count({column}) AS n_null,
               count(DISTINCT {column}) AS n_distinct
        FROM {table}"""
    for table, schema in _PROFILED_SCHEMAS.items()
    for ordinal, (column, data_type) in enumerate(schema.items(), start=1)
)

PROGRAMME_SIZE = """
    SELECT table_name, escenario, greatest(max(item), 0) AS total_by_max, count(item) AS total_by_distinct,
           coalesce(string_agg(item, ', ' ORDER BY item), '') AS item_list,
           total_by_max - count(*) FILTER (item >= 1) AS n_gaps
    FROM (
        SELECT 'sesiones' AS table_name, '' AS escenario, sesion_num AS item FROM sesiones
        UNION SELECT 'trabajos', '', trabajo_num FROM trabajos
        UNION SELECT 'sesiones_escenario', escenario, sesion_num FROM sesiones_escenario
        UNION SELECT 'trabajos_escenario', escenario, trabajo_num FROM trabajos_escenario
        UNION SELECT 'sesiones_momento', escenario, sesion_num FROM sesiones_momento
        UNION SELECT 'trabajos_momento', escenario, trabajo_num FROM trabajos_momento)
    GROUP BY table_name, escenario"""

LOG_QUALITY_AUDIT = f"""
    WITH judged AS (
        SELECT kind, estudiante_id, [
                   estudiante_id IS NULL,
                   estudiante_id IS NOT NULL AND id IS NULL,
                   item_num IS NULL OR item_num NOT BETWEEN 1 AND 10,
                   NOT valid,
                   timestamp IS NULL,
                   timestamp < {COURSE_START} OR timestamp > {COURSE_END},
                   timestamp > recibido,
                   row_number() OVER (PARTITION BY kind, evento_id) > 1
               ] AS broken
        FROM {EVENTS} LEFT JOIN estudiantes ON id = estudiante_id
    )
    SELECT kind, rule_name, count(*) FILTER (broken[place]) AS n_bad,
           count(DISTINCT estudiante_id) FILTER (broken[place]) AS n_students, count(broken) AS n_rows,
           n_bad / nullif(n_rows, 0) AS bad_share
    FROM (VALUES ('sesion'), ('trabajo')) k(kind)
    CROSS JOIN (VALUES (1, 'null_student'), (2, 'unknown_student'), (3, 'bad_item'), (4, 'bad_value'), (5, 'null_time'),
                       (6, 'outside_programme'), (7, 'future_time'), (8, 'repeated_row')) r(place, rule_name)
    LEFT JOIN judged USING (kind)
    GROUP BY kind, rule_name"""

UNKNOWN_STUDENTS = f"""
    SELECT estudiante_id, count(*) FILTER (kind = 'sesion') AS session_rows,
           count(*) FILTER (kind = 'trabajo') AS assignment_rows, count(*) FILTER (kind = 'encuesta') AS survey_rows,
           min(timestamp) AS first_seen, max(timestamp) AS last_seen,
           EXISTS (SELECT 1 FROM inscripciones i WHERE i.estudiante_id = e.estudiante_id) AS has_form
    FROM (SELECT kind, estudiante_id, timestamp FROM {EVENTS}
          UNION ALL SELECT 'encuesta', estudiante_id, timestamp FROM encuestas) e
    WHERE estudiante_id IS NOT NULL AND estudiante_id NOT IN (SELECT id FROM estudiantes)
    GROUP BY estudiante_id"""

REPEATED_CELLS = f"""
    SELECT kind, estudiante_id, item_num, count(*) AS n_rows, count(DISTINCT evento_id) AS n_events,
           list(value ORDER BY timestamp NULLS LAST, evento_id)[1] AS earliest_value,
           list(value ORDER BY timestamp NULLS LAST, evento_id)[-1] AS latest_value,
           count(DISTINCT value) > 1 AS conflicting
    FROM (SELECT *, if(kind = 'sesion', tipo_asistencia, entregado::VARCHAR) AS value FROM {EVENTS})
    WHERE estudiante_id IS NOT NULL AND item_num IS NOT NULL
    GROUP BY ALL HAVING count(*) > 1"""

RATE_INFLATION = f"""
    SELECT estudiante_id, kind, count(*) AS n_rows, count(DISTINCT item_num) FILTER (inside AND valid) AS n_items,
           count(*) FILTER (inside AND NOT valid) AS n_invalid, count(*) FILTER (inside IS NOT TRUE) AS n_outside,
           count(*) FILTER (inside AND valid) - n_items AS n_repeats,
           10::DOUBLE * n_rows AS pct_by_rows, 10::DOUBLE * n_items AS pct_by_items
    FROM (SELECT *, item_num BETWEEN 1 AND 10 AS inside FROM {EVENTS}) JOIN estudiantes ON id = estudiante_id
    GROUP BY estudiante_id, kind HAVING n_rows > n_items"""

_REPAIRED = f"""(
    SELECT * REPLACE (
        valid OR upper(strip_accents(trim(tipo_asistencia, ' '))) IN ('EN VIVO', 'GRABACION') AS valid)
    FROM {EVENTS})"""

MISSPELT_STATUS_IMPACT = f"""
    SELECT id, (r.done_sessions - l.done_sessions)::INT AS sessions_lost, l.score::DOUBLE AS score,
           r.score::DOUBLE AS score_if_repaired
    FROM {scores()} l JOIN {scores(_REPAIRED)} r USING (id) WHERE sessions_lost > 0"""

STAGE_RECONCILIATION = f"""
    WITH cell AS (
        SELECT escenario, kind, estudiante_id, item_num, bool_or(positive) AS positive
        FROM {STAGE_EVENTS} WHERE estudiante_id IS NOT NULL AND item_num IS NOT NULL GROUP BY ALL
    )
    SELECT from_label, to_label, a.kind, a.estudiante_id, a.item_num,
           CASE WHEN b.kind IS NULL THEN 'vanished' WHEN b.positive THEN 'gained' ELSE 'lost' END AS outcome
    FROM (VALUES ('momento_0_inicio', 'momento_1_medio'),
                 ('momento_1_medio', 'momento_2_final')) v(from_label, to_label)
    JOIN cell a ON a.escenario = from_label
    LEFT JOIN cell b ON b.escenario = to_label AND b.kind = a.kind AND b.estudiante_id = a.estudiante_id
                        AND b.item_num = a.item_num
    WHERE a.positive IS DISTINCT FROM b.positive"""

_RESTATED = events_before(EARLY_REVIEW)
_PUBLISHED = f"(SELECT * FROM {_RESTATED} WHERE recibido < {EARLY_REVIEW})"

LATE_EVENT_RESTATEMENT = f"""
    SELECT id, items_gained, items_lost, p.score AS score_published, r.score AS score_restated
    FROM (
        SELECT id, (count(*) FILTER (r.done))::INT AS items_gained, (count(*) FILTER (p.done))::INT AS items_lost
        FROM {student_item_cells(_PUBLISHED)} p JOIN {student_item_cells(_RESTATED)} r USING (id, item_name)
        WHERE p.done <> r.done GROUP BY id
    ) JOIN {scores(_PUBLISHED)} p USING (id) JOIN {scores(_RESTATED)} r USING (id)"""

LINKED_ACCOUNTS = """
    WITH RECURSIVE handles AS (
        SELECT id, 'email' AS kind, lower(trim(email, ' ')) AS handle FROM estudiantes
        UNION ALL SELECT id, 'username', lower(trim(username, ' ')) FROM estudiantes
    ), links AS (
        SELECT a.id AS here, b.id AS there FROM handles a JOIN handles b USING (kind, handle) WHERE handle <> ''
    ), reach(id, other) AS (
        SELECT id, id FROM estudiantes UNION SELECT id, there FROM reach JOIN links ON here = other
    )
    SELECT id, min(other) AS group_id, count(DISTINCT other) AS group_size,
           (count(DISTINCT trabajo_num) FILTER (trabajo_num BETWEEN 1 AND 10))::INT AS group_assignments
    FROM reach LEFT JOIN trabajos ON estudiante_id = other GROUP BY id"""
