"""DuckDB SQL equivalents of the jobs in `jobs.monitoring`."""

from cohortwatch.jobs.common_sql import (
    ATTENDED,
    EARLY_REVIEW,
    EVENTS,
    STAGE_EVENTS,
    STANDARD_ITEMS,
    student_item_cells,
    events_before,
    max_item_numbers,
    common_labels,
    percent,
    student_summaries,
)
from cohortwatch.jobs.files_sql import (
    EVENT_CSV_INGEST,
    RESOLVED_EVENTS,
    ROSTER_CSV_INGEST,
    SCENARIO_SOURCES,
)


def _compact_base_sql(events: str, session_count: str, assignment_count: str) -> str:
    items = f"""(
        SELECT 'sesion' AS kind, unnest(range(1, {session_count} + 1))::INT AS item_num
        UNION ALL SELECT 'trabajo', unnest(range(1, {assignment_count} + 1))::INT)"""
    return f"""
        SELECT id, name, username, email, encuesta_inicial, encuesta_final,
               coalesce(statuses, '') AS celdas_sesion, coalesce(flags, '') AS celdas_trabajo,
               primera_actividad, sesiones_asistidas, sesiones_en_vivo, sesiones_grabacion, trabajos_entregados,
               pct_asistencia, pct_entrega, ultima_actividad,
               40 * coalesce(attended, 0) + 50 * coalesce(delivered, 0)
                   + 5 * encuesta_inicial::DOUBLE + 5 * encuesta_final::DOUBLE AS complecion_min,
               coalesce(unseen, '') AS sesiones_no_vistas, coalesce(undelivered, '') AS trabajos_no_avalados
        FROM estudiantes
        LEFT JOIN (
            SELECT id,
                   string_agg(status, ', ' ORDER BY item_num) FILTER (kind = 'sesion') AS statuses,
                   string_agg(done::INT, ', ' ORDER BY item_num) FILTER (kind = 'trabajo') AS flags,
                   avg(done::INT) FILTER (kind = 'sesion') AS attended,
                   avg(done::INT) FILTER (kind = 'trabajo') AS delivered,
                   string_agg(item_name, ', ' ORDER BY item_num) FILTER (kind = 'sesion' AND NOT done) AS unseen,
                   string_agg(item_name, ', ' ORDER BY item_num) FILTER (kind = 'trabajo' AND NOT done) AS undelivered
            FROM {student_item_cells(events, items)} GROUP BY id
        ) USING (id)
        LEFT JOIN {student_summaries(events, session_count, assignment_count)} ON estudiante_id = id"""


def inferred_base_sql(events: str) -> str:
    """Return SQL for the base, with item counts inferred from the events and item values concatenated."""
    return _compact_base_sql(events, *max_item_numbers(events))


def wide_base_sql(events: str) -> str:
    """Return SQL for the standard programme's base, pivoted to one column per item."""
    roster_columns = "id, name, username, email, encuesta_inicial, encuesta_final"
    pivot_exprs = [
        *(
            f"min(status) FILTER (item_name = 'sesion_{n}') AS sesion_{n}"
            for n in range(1, 11)
        ),
        *(
            f"min(done::TINYINT) FILTER (item_name = 'trabajo_{n}') AS trabajo_{n}"
            for n in range(1, 11)
        ),
    ]
    return f"""
        SELECT {roster_columns}, wide.* EXCLUDE (id), base.* EXCLUDE ({roster_columns}, celdas_sesion, celdas_trabajo)
        FROM ({_compact_base_sql(events, "10", "10")}) base
        JOIN (SELECT id, {", ".join(pivot_exprs)} FROM {student_item_cells(events)} GROUP BY id) wide USING (id)"""


def detail_cell_aggregates(kind: str, item_count: int) -> str:
    """Return SQL aggregates that select the value and timestamp of each item's earliest row."""
    value_column, value_suffix = (
        ("tipo_asistencia", "tipo") if kind == "sesion" else ("entregado", "entregado")
    )
    return ", ".join(
        f"first({column} ORDER BY timestamp NULLS LAST, evento_id) "
        f"FILTER (kind = '{kind}' AND item_num = {item_num}) AS {kind}_{item_num}_{suffix}"
        for item_num in range(1, item_count + 1)
        for column, suffix in ((value_column, value_suffix), ("timestamp", "timestamp"))
    )


MONITORING_BASE = inferred_base_sql(EVENTS)

MONITORING_BASE_CUTOFF = inferred_base_sql(events_before(EARLY_REVIEW))

MONITORING_BASE_FIXED_TOTALS = wide_base_sql(EVENTS)

BASE_OVERVIEW = f"""
    SELECT id, sesiones_asistidas, trabajos_entregados, primera_actividad, ultima_actividad, complecion_min,
           sesiones_no_vistas, trabajos_no_avalados
    FROM ({_compact_base_sql(EVENTS, "10", "10")})"""

EXPORTED_BASE_PREVIEW = f"""
    SELECT * EXCLUDE (primera_actividad, trabajos_no_avalados) FROM ({BASE_OVERVIEW}) ORDER BY id LIMIT 5"""

_STAGE_TOTALS = f"""(
    SELECT escenario, count(DISTINCT item_num) FILTER (kind = 'sesion') AS n,
           count(DISTINCT item_num) FILTER (kind = 'trabajo') AS m
    FROM {STAGE_EVENTS} WHERE escenario IN {common_labels(STAGE_EVENTS)} GROUP BY escenario)"""

MONITORING_BASE_DETAIL = f"""
    WITH per_student AS (
        SELECT escenario, estudiante_id AS id, {detail_cell_aggregates("sesion", 8)}, {detail_cell_aggregates("trabajo", 4)},
               (sum(positive::INT) FILTER (kind = 'sesion'))::BIGINT AS sesiones_asistidas,
               (sum(if(tipo_asistencia = 'EN VIVO', 1, 0)) FILTER (kind = 'sesion'))::BIGINT AS sesiones_en_vivo,
               (sum(if(tipo_asistencia = 'GRABACIÓN', 1, 0)) FILTER (kind = 'sesion'))::BIGINT AS sesiones_grabacion,
               (sum(positive::INT) FILTER (kind = 'trabajo'))::BIGINT AS trabajos_entregados,
               min(timestamp) AS primera_actividad, max(timestamp) AS ultima_actividad
        FROM {STAGE_EVENTS} GROUP BY escenario, estudiante_id
    )
    SELECT t.escenario, s.* EXCLUDE (encuesta_inicial, encuesta_final),
           p.* EXCLUDE (escenario, id, primera_actividad, ultima_actividad),
           {percent("sesiones_asistidas", "n")} AS pct_asistencia,
           {percent("trabajos_entregados", "m")} AS pct_entrega, primera_actividad, ultima_actividad
    FROM {_STAGE_TOTALS} t CROSS JOIN estudiantes s
    LEFT JOIN per_student p ON p.escenario = t.escenario AND p.id = s.id"""

MONITORING_BY_SCENARIO = f"WITH resolved AS MATERIALIZED {RESOLVED_EVENTS} " + " UNION ALL ".join(
    f"""SELECT '{label}' AS escenario, id, pct_asistencia, pct_entrega, complecion_min,
               sesiones_no_vistas, trabajos_no_avalados
        FROM ({inferred_base_sql(f"(SELECT * FROM resolved WHERE label = '{label}')")})
        WHERE '{label}' IN (SELECT label FROM {SCENARIO_SOURCES} WHERE source_label IS NOT NULL)"""
    for label in ("base", "optimista", "pesimista", "ordenado")
)

MONITORING_EXPORT = f"""
    WITH early AS (
        SELECT * FROM {RESOLVED_EVENTS} WHERE timestamp < {EARLY_REVIEW}
    ), totals AS (
        SELECT label, kind, greatest(max(item_num), 0) AS total FROM early GROUP BY ALL
    ), rates AS (
        SELECT label, kind, {percent("count(*)", "total")} AS rate
        FROM early JOIN totals USING (label, kind) JOIN estudiantes ON id = estudiante_id
        GROUP BY label, kind, total, id
    ), written AS (
        SELECT label, 'bm_' || label || '_2024-02-20' AS folder, (SELECT count(*) FROM estudiantes) AS n_rows,
               (SELECT 17 + coalesce(sum(total), 0) FROM totals t WHERE t.label = s.label)::INT AS n_columns,
               (SELECT avg(rate) FROM rates r WHERE r.label = s.label AND kind = 'sesion') AS mean_pct_asistencia,
               (SELECT avg(rate) FROM rates r WHERE r.label = s.label AND kind = 'trabajo') AS mean_pct_entrega
        FROM {SCENARIO_SOURCES} s WHERE source_label IS NOT NULL
    )
    SELECT label AS escenario, written.* EXCLUDE (label) FROM {SCENARIO_SOURCES} LEFT JOIN written USING (label)"""

MONITORING_DETAIL_EXPORT = f"""
    WITH written AS (
        SELECT escenario, 'bm_' || escenario AS folder, count(id) AS n_rows, (15 + 2 * n + 2 * m)::INT AS n_columns,
               avg(pct_asistencia) AS mean_pct_asistencia, avg(pct_entrega) AS mean_pct_entrega
        FROM {_STAGE_TOTALS} LEFT JOIN ({MONITORING_BASE_DETAIL}) USING (escenario) GROUP BY escenario, n, m
    )
    SELECT * FROM (VALUES ('momento_0_inicio'), ('momento_1_medio'), ('momento_2_final'), ('momento_2_optimista'),
                          ('momento_2_pesimista'), ('momento_2_ordenado')) v(escenario)
    LEFT JOIN written USING (escenario)"""

MONITORING_BASE_FROM_CSV = f"""
    WITH roster AS (
        SELECT * FROM ({ROSTER_CSV_INGEST}) WHERE accepted
    ), events AS (
        SELECT *, row_number() OVER (PARTITION BY kind, estudiante_id, item_num ORDER BY archivo, linea) AS place
        FROM ({EVENT_CSV_INGEST}) WHERE accepted
    ), lists AS (
        SELECT r.archivo, r.linea,
               string_agg(coalesce(tipo_asistencia, 'SIN ASISTENCIA'), ', ' ORDER BY i.item_num)
                   FILTER (i.kind = 'sesion') AS celdas_sesion,
               string_agg(coalesce(place, 0), ', ' ORDER BY i.item_num) FILTER (i.kind = 'trabajo') AS celdas_trabajo,
               4 * count(*) FILTER (tipo_asistencia IN {ATTENDED}) + 5 * count(*) FILTER (e.kind = 'trabajo') AS points
        FROM roster r CROSS JOIN {STANDARD_ITEMS} i
        LEFT JOIN events e ON e.estudiante_id = r.id AND e.kind = i.kind AND e.item_num = i.item_num AND place = 1
        GROUP BY ALL
    ), totals AS (
        SELECT estudiante_id, nullif(count(*) FILTER (kind = 'sesion'), 0) AS sesiones_asistidas,
               nullif(count(*) FILTER (kind = 'trabajo'), 0) AS trabajos_entregados, max(event_time) AS ultima_actividad
        FROM events GROUP BY ALL
    )
    SELECT id, name, celdas_sesion, celdas_trabajo, sesiones_asistidas, trabajos_entregados, ultima_actividad,
           points + 5 * encuesta_inicial::DOUBLE + 5 * encuesta_final::DOUBLE AS complecion_min
    FROM roster JOIN lists USING (archivo, linea) LEFT JOIN totals ON estudiante_id = id"""

EXPORTED_BASE_REIMPORT = f"""
    SELECT escenario, id, kind, item_num, nullif(coalesce(tipo_asistencia, entregado::VARCHAR), '') AS value_text,
           timestamp AS event_time, n_items
    FROM {STAGE_EVENTS} JOIN estudiantes ON id = estudiante_id JOIN {common_labels(STAGE_EVENTS)} USING (escenario)
    JOIN (SELECT escenario, kind, count(DISTINCT item_num)::INT AS n_items FROM {STAGE_EVENTS} GROUP BY ALL)
        USING (escenario, kind)
    WHERE item_num IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY escenario, id, kind, item_num ORDER BY timestamp NULLS LAST, evento_id) = 1
            AND (value_text IS NOT NULL OR timestamp IS NOT NULL)"""
