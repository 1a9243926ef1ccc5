"""DuckDB SQL equivalents of the jobs in `jobs.upkeep`."""

from cohortwatch.jobs.common_sql import (
    EARLY_REVIEW,
    EVENTS,
    MID_COURSE,
    STANDARD_ITEMS,
    events_before,
    scores,
    uniform,
)
from cohortwatch.jobs.monitoring_sql import BASE_OVERVIEW, inferred_base_sql

EVENT_STORE_MERGE = f"""
    SELECT DISTINCT kind, evento_id, estudiante_id, item_num, tipo_asistencia, timestamp AS event_time, recibido,
           CASE WHEN estudiante_id IS NULL THEN 'null_student'
                WHEN id IS NULL THEN 'unknown_student'
                WHEN item_num IS NULL OR item_num NOT BETWEEN 1 AND 10 THEN 'bad_item'
                WHEN NOT valid THEN 'bad_value'
                WHEN timestamp IS NULL THEN 'null_time'
                ELSE 'ok' END AS verdict
    FROM {EVENTS} LEFT JOIN estudiantes ON id = estudiante_id"""

MONITORING_INCREMENTAL_REFRESH = BASE_OVERVIEW

REVIEW_DATE_BASES = f"""
    SELECT {EARLY_REVIEW}::DATE AS cutoff, * FROM ({inferred_base_sql(events_before(EARLY_REVIEW))})
    UNION ALL SELECT {MID_COURSE}::DATE, * FROM ({inferred_base_sql(events_before(MID_COURSE))})
    UNION ALL SELECT NULL, * FROM ({inferred_base_sql(EVENTS)})"""

ACCOUNT_HANDLES = f"""
    SELECT solicitud_id, estudiante_id, given || ' ' || family AS name,
           replace(lower(given[1] || family), ' ', '') AS stem,
           stem || (10 + floor({uniform("solicitud_id", "number")} * 990)::INT) AS username,
           username || '@' || ['correo.example', 'buzon.example', 'aula.example', 'campus.example', 'red.example']
               [1 + floor({uniform("solicitud_id", "domain")} * 5)::INT] AS email
    FROM (SELECT *, trim(nombre, ' ') AS given, trim(apellido, ' ') AS family FROM inscripciones)
    WHERE given <> '' AND family <> ''"""

ROSTER_UPSERT = """
    WITH latest AS (
        SELECT * FROM inscripciones WHERE estudiante_id IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY estudiante_id ORDER BY enviado DESC NULLS LAST, solicitud_id DESC) = 1
    )
    SELECT * FROM estudiantes WHERE id NOT IN (SELECT estudiante_id FROM latest)
    UNION ALL
    SELECT estudiante_id, nombre || ' ' || apellido, username, email, f.pregunta_1, f.pregunta_2, f.pregunta_3,
           if(id IS NULL, 0, encuesta_inicial), if(id IS NULL, 0, encuesta_final)
    FROM latest f LEFT JOIN estudiantes ON id = estudiante_id WHERE baja IS NOT TRUE"""

SURVEY_FLAGS_MERGE = """
    SELECT id, new_inicial AS encuesta_inicial, new_final AS encuesta_final, inicial_at, final_at,
           (new_inicial IS DISTINCT FROM old_inicial) OR (new_final IS DISTINCT FROM old_final) AS changed
    FROM (
        SELECT id, encuesta_inicial AS old_inicial, encuesta_final AS old_final,
               if(bool_or(encuesta = 'inicial'), 1, encuesta_inicial) AS new_inicial,
               if(bool_or(encuesta = 'final'), 1, encuesta_final) AS new_final,
               min(timestamp) FILTER (encuesta = 'inicial') AS inicial_at,
               min(timestamp) FILTER (encuesta = 'final') AS final_at
        FROM estudiantes LEFT JOIN encuestas ON estudiante_id = id GROUP BY id, encuesta_inicial, encuesta_final)"""


def _snapshot_sql(cutoff: str) -> str:
    events = events_before(cutoff)
    return f"""
        SELECT *, {cutoff}::DATE AS cutoff,
               (SELECT max(timestamp) FROM {events} WHERE estudiante_id = s.id) AS ultima_actividad
        FROM {scores(events)} s"""


_SNAPSHOTS = " UNION ALL ".join(
    _snapshot_sql(f"(TIMESTAMP '2024-02-12' + INTERVAL {week} WEEK)")
    for week in range(8)
)

WEEKLY_MONITORING_SNAPSHOTS = f"""
    SELECT id, cutoff, done_sessions::INT AS done_sessions, done_assignments::INT AS done_assignments, score,
           score - lag(score) OVER (PARTITION BY id ORDER BY cutoff) AS score_change, ultima_actividad
    FROM ({_SNAPSHOTS})"""

PROGRESS_SNAPSHOT = f"""
    SELECT momento, estudiante_id, item_limit, count(*) FILTER (kind = 'sesion') AS session_rows,
           count(*) FILTER (kind = 'trabajo') AS assignment_rows, max(timestamp) AS ultima_actividad
    FROM {EVENTS} JOIN (VALUES (0, 2), (1, 5), (2, 10)) v(momento, item_limit) ON item_num <= item_limit
    WHERE estudiante_id IS NOT NULL GROUP BY ALL"""

CREDIT_LEDGER = f"""
    WITH counted AS (
        SELECT DISTINCT id, kind || '_' || item_num AS item_name, kind, evento_id, timestamp, recibido, valid
        FROM {EVENTS} JOIN estudiantes ON id = estudiante_id WHERE item_num BETWEEN 1 AND 10
    ), states AS (
        SELECT id, item_name, known_from, kind, evento_id, kind = 'trabajo' OR valid AS done
        FROM (SELECT DISTINCT id, item_name, recibido AS known_from FROM counted) JOIN counted USING (id, item_name)
        WHERE recibido <= known_from
        QUALIFY row_number() OVER (PARTITION BY id, item_name, known_from ORDER BY timestamp NULLS LAST, evento_id) = 1
    )
    SELECT id, item_name, known_from,
           lead(known_from) OVER (PARTITION BY id, item_name ORDER BY known_from) AS known_to, evento_id,
           if(kind = 'trabajo', 5, if(done, 4, -4)) AS points_change,
           (sum(points_change) OVER (PARTITION BY id ORDER BY known_from))::INT AS points_after
    FROM (SELECT * FROM states
          QUALIFY done <> lag(done, 1, false) OVER (PARTITION BY id, item_name ORDER BY known_from))"""

COURSE_CLOSEOUT = f"""
    WITH final_roster AS (
        SELECT id, if(bool_or(encuesta = 'inicial'), 1, r.encuesta_inicial) AS encuesta_inicial,
               if(bool_or(encuesta = 'final'), 1, r.encuesta_final) AS encuesta_final
        FROM ({ROSTER_UPSERT}) r LEFT JOIN encuestas ON estudiante_id = id
        GROUP BY id, r.encuesta_inicial, r.encuesta_final
    ), judged AS (
        SELECT *, estudiante_id AS id, valid AND item_num BETWEEN 1 AND 10 AND timestamp IS NOT NULL AS ok FROM {EVENTS}
    ), activity AS (
        SELECT id, nullif(count(DISTINCT evento_id) FILTER (ok AND kind = 'sesion'), 0) AS sesiones_asistidas,
               nullif(count(DISTINCT evento_id) FILTER (ok AND kind = 'trabajo'), 0) AS trabajos_entregados,
               count(*) - count(DISTINCT (kind, evento_id)) FILTER (ok) AS others,
               max(timestamp) FILTER (ok) AS ultima_actividad
        FROM judged GROUP BY id
    ), pending AS (
        SELECT id, sum(if(kind = 'sesion', 4, 5)) AS missed,
               string_agg(kind || '_' || item_num, ', ' ORDER BY kind, item_num) AS names
        FROM (SELECT * FROM final_roster CROSS JOIN {STANDARD_ITEMS})
        ANTI JOIN (SELECT * FROM judged WHERE ok) USING (id, kind, item_num) GROUP BY id
    )
    SELECT id, encuesta_inicial, encuesta_final, sesiones_asistidas, trabajos_entregados,
           coalesce(others, 0) AS n_set_aside, ultima_actividad,
           (90 - coalesce(missed, 0) + 5 * encuesta_inicial + 5 * encuesta_final)::DOUBLE AS complecion_min,
           coalesce(names, '') AS pending_items
    FROM final_roster LEFT JOIN activity USING (id) LEFT JOIN pending USING (id)"""

WITHDRAWAL_REVIEW = f"""
    SELECT id, enviado AS withdrew_at, base.* EXCLUDE (id), coalesce(ultima_actividad > enviado, false) AS active_since
    FROM ({BASE_OVERVIEW}) base JOIN inscripciones ON id = estudiante_id
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY enviado DESC NULLS LAST, solicitud_id DESC) = 1 AND baja"""

OUTREACH_AUDIENCES = f"""
    WITH sets AS (
        SELECT id, coalesce(list(DISTINCT item_num) FILTER (kind = 'sesion' AND valid), []) AS s,
               coalesce(list(DISTINCT item_num) FILTER (kind = 'trabajo'), []) AS t
        FROM estudiantes LEFT JOIN {EVENTS} ON id = estudiante_id AND item_num BETWEEN 1 AND 10 GROUP BY id
    ), audiences AS (
        SELECT 'never_started' AS audience, id FROM sets WHERE s = [] AND t = []
        UNION ALL SELECT 'lapsed', id FROM sets WHERE list_max(s || t) <= 3
        UNION ALL SELECT 'watches_only', id FROM sets WHERE s <> [] AND t = []
        UNION ALL SELECT 'submits_only', id FROM sets WHERE s = [] AND t <> []
        UNION ALL SELECT 'all_delivered', id FROM sets WHERE len(t) = 10
        UNION ALL SELECT 'last_step', id FROM sets WHERE 10 IN s AND 9 IN t AND 10 NOT IN t
    )
    SELECT *, count(*) OVER (PARTITION BY audience) AS audience_size FROM audiences"""
