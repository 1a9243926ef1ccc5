"""DuckDB SQL equivalents of the jobs in `jobs.steps`."""

from cohortwatch.jobs.common_sql import (
    EARLY_REVIEW,
    EVENTS,
    STAGE_EVENTS,
    student_item_cells,
    events_before,
    max_item_numbers,
    format_iso_time,
    parse_iso_time,
    scores,
    student_summaries,
)
from cohortwatch.jobs.monitoring_sql import (
    BASE_OVERVIEW,
    MONITORING_BASE,
    wide_base_sql,
)
from cohortwatch.jobs.participation_sql import PARTICIPATION_REPORT, STUDENT_SUMMARY

_LOG_COLUMNS = "* EXCLUDE (positive, valid)"
_EARLY_EVENTS = events_before(EARLY_REVIEW)
_METRIC_COLUMNS = {
    "sesion": "sesiones_asistidas, sesiones_en_vivo, sesiones_grabacion, pct_asistencia",
    "trabajo": "trabajos_entregados, pct_entrega",
}


def _summary_sql(kind: str) -> str:
    events = f"(SELECT * FROM {EVENTS} WHERE kind = '{kind}')"
    summaries = student_summaries(events, *max_item_numbers(events))
    return f"SELECT estudiante_id, {_METRIC_COLUMNS[kind]}, primera_actividad, ultima_actividad FROM {summaries}"


def _dense_summary_sql(kind: str) -> str:
    events = (
        f"(SELECT * FROM {STAGE_EVENTS} WHERE kind = '{kind}' AND escenario = stage)"
    )
    return f"""SELECT stage AS escenario, estudiante_id, {_METRIC_COLUMNS[kind]}, primera_actividad, ultima_actividad
               FROM (SELECT escenario AS stage, count(DISTINCT item_num) AS total
                     FROM {STAGE_EVENTS} WHERE kind = '{kind}' GROUP BY escenario),
               LATERAL {student_summaries(events, "total", "total", counted="positive")}"""


def _sortable_name(kind: str) -> str:
    """Build an expression that prefixes the item name with a sort key, so pivot columns follow item order."""
    return f"(item_num + 5000000000) || ':{kind}_' || item_num"


def _pivot_sql(kind: str, value_expr: str) -> str:
    items = f"""(SELECT '{kind}' AS kind, unnest(range(1, max(item_num) + 1)) AS item_num
                 FROM {EVENTS} e WHERE e.kind = '{kind}')"""
    long_format = f"SELECT id, {_sortable_name(kind)} AS item, {value_expr} AS cell FROM {student_item_cells(items=items)}"
    return rf"SELECT id, COLUMNS('^\d+:(.*)') AS '\1' FROM (PIVOT ({long_format}) ON item USING first(cell) GROUP BY id)"


def _pivot_details_sql(kind: str, value_column: str, suffix: str) -> str:
    long_format = f"SELECT *, {_sortable_name(kind)} AS item FROM {STAGE_EVENTS} WHERE kind = '{kind}'"
    deduplicated = f"""{long_format} QUALIFY row_number() OVER (
        PARTITION BY escenario, estudiante_id, item_num ORDER BY timestamp NULLS LAST, evento_id) = 1"""
    return rf"""SELECT escenario, estudiante_id, COLUMNS('^\d+:(.*)') AS '\1'
                FROM (PIVOT ({deduplicated}) ON item USING max({value_column}) AS {suffix}, max(timestamp) AS timestamp
                      GROUP BY escenario, estudiante_id)
                WHERE estudiante_id IS NOT NULL"""


def _pending_items_sql(kind: str) -> str:
    return f"""SELECT id, (row_number() OVER (PARTITION BY id ORDER BY item_num) - 1)::INT AS place, item_name
               FROM {student_item_cells()} WHERE kind = '{kind}' AND NOT done"""


CSV_SINK = "SELECT * FROM sesiones"
DROP_BY_PREFIX = (
    "SELECT * EXCLUDE (pregunta_1, pregunta_2, pregunta_3) FROM estudiantes"
)
SELECT_RENAME = f"SELECT {_LOG_COLUMNS} FROM {EVENTS}"
NORMALIZE_TYPES = f"SELECT {_LOG_COLUMNS} FROM {STAGE_EVENTS}"
PARSE_TIMESTAMP = f"""
    SELECT evento_id, timestamp AS time_text, {parse_iso_time("timestamp")} AS event_time FROM sesiones_momento"""
FORMAT_TIMESTAMP = (
    f"SELECT evento_id, {format_iso_time('timestamp')} AS time_text FROM sesiones"
)
CUTOFF_FILTER = f"SELECT {_LOG_COLUMNS} FROM {_EARLY_EVENTS}"
POSITIVE_EVENTS = f"SELECT {_LOG_COLUMNS} FROM {EVENTS} WHERE positive"

TOTALS_BY_MAX = (
    "SELECT 'sesion' AS kind, {} AS total UNION ALL SELECT 'trabajo', {}".format(
        *max_item_numbers()
    )
)
DISTINCT_ITEMS = f"SELECT DISTINCT escenario, kind, item_num FROM {STAGE_EVENTS} WHERE item_num IS NOT NULL"
TOTALS_BY_DISTINCT = (
    f"SELECT escenario, kind, count(*) AS total FROM ({DISTINCT_ITEMS}) GROUP BY ALL"
)

ROSTER_ITEM_GRID = "SELECT id AS estudiante_id, n::INT AS sesion_num FROM estudiantes, range(1, 11) r(n)"
DENSIFY_SESSIONS = f"""
    SELECT estudiante_id, evento_id, sesion_num, tipo_asistencia, timestamp, recibido
    FROM ({ROSTER_ITEM_GRID}) LEFT JOIN sesiones USING (estudiante_id, sesion_num)"""
FILL_DEFAULTS = f"""
    SELECT estudiante_id, sesion_num, coalesce(tipo_asistencia, 'SIN ASISTENCIA') AS tipo_asistencia, evento_id
    FROM ({DENSIFY_SESSIONS})"""
DENSIFY_ASSIGNMENTS = f"""
    SELECT estudiante_id, trabajo_num, (evento_id IS NOT NULL)::TINYINT AS entregado, evento_id
    FROM ({ROSTER_ITEM_GRID}) g(estudiante_id, trabajo_num) LEFT JOIN trabajos USING (estudiante_id, trabajo_num)"""
PIVOT_SESSIONS = _pivot_sql("sesion", "status")
PIVOT_ASSIGNMENTS = _pivot_sql("trabajo", "done::TINYINT")
DEFAULT_COLUMNS = (
    f"SELECT * FROM ({wide_base_sql(EVENTS)}) ANTI JOIN {EVENTS} ON estudiante_id = id"
)
PIVOT_SESSIONS_DETAIL = _pivot_details_sql("sesion", "tipo_asistencia", "tipo")
PIVOT_ASSIGNMENTS_DETAIL = _pivot_details_sql("trabajo", "entregado", "entregado")

SESSION_SUMMARY = _summary_sql("sesion")
ASSIGNMENT_SUMMARY = _summary_sql("trabajo")
SESSION_SUMMARY_DENSE = _dense_summary_sql("sesion")
ASSIGNMENT_SUMMARY_DENSE = _dense_summary_sql("trabajo")
MERGE_SUMMARIES = f"SELECT * FROM {student_summaries(_EARLY_EVENTS, *max_item_numbers(_EARLY_EVENTS))}"
PERCENT_OF_TOTAL = (
    f"SELECT estudiante_id, pct_asistencia, pct_entrega FROM ({STUDENT_SUMMARY})"
)
ACTIVITY_SPAN = f"SELECT estudiante_id, primera_actividad, ultima_actividad FROM ({STUDENT_SUMMARY})"
ROSTER_ENRICH = f"""
    SELECT * EXCLUDE (estudiante_id)
    FROM ({DROP_BY_PREFIX}) LEFT JOIN {student_summaries(EVENTS, "10", "10")} ON estudiante_id = id"""
ORDER_COLUMNS = f"""
    SELECT id, name, username, email, encuesta_inicial, encuesta_final, primera_actividad, sesiones_asistidas,
           sesiones_en_vivo, sesiones_grabacion, trabajos_entregados, pct_asistencia, pct_entrega, ultima_actividad
    FROM ({ROSTER_ENRICH})"""

_FLAGS = [
    f"bool_or(done AND item_name = '{kind}_{n}') AS {kind}_{n}"
    for kind in _METRIC_COLUMNS
    for n in range(1, 11)
]
COMPLETION_FLAGS = (
    f"SELECT id, {', '.join(_FLAGS)} FROM {student_item_cells()} GROUP BY id"
)
COMPLETION_RATIO = f"""
    SELECT id, done_sessions / 10 AS ratio_sesion, done_assignments / 10 AS ratio_trabajo FROM {scores()}"""
COMPLETION_SCORE = f"SELECT id, score::DOUBLE AS complecion_min FROM {scores()}"
PENDING_SESSIONS = _pending_items_sql("sesion")
PENDING_ASSIGNMENTS = _pending_items_sql("trabajo")
JOIN_LIST = (
    f"SELECT id, sesiones_no_vistas, trabajos_no_avalados FROM ({BASE_OVERVIEW})"
)

ATTENDANCE_BY_SESSION = f"SELECT item_num AS sesion_num, cnt, pct FROM ({PARTICIPATION_REPORT}) WHERE kind = 'sesion'"
DELIVERY_BY_ASSIGNMENT = f"""
    SELECT item_num AS trabajo_num, cnt, pct FROM ({PARTICIPATION_REPORT}) WHERE kind = 'trabajo'"""
SORT_BY_ITEM = f"""
    SELECT kind, item_num, count(*) AS n_rows, count(*) FILTER (positive) AS cnt
    FROM {EVENTS} WHERE item_num IS NOT NULL GROUP BY ALL ORDER BY kind, item_num"""
RATE_BAR = f"SELECT kind, item_num, pct_text, bar FROM ({PARTICIPATION_REPORT})"
COHORT_MEANS = f"""
    SELECT avg(pct_asistencia) AS mean_pct_asistencia, avg(pct_entrega) AS mean_pct_entrega FROM ({MONITORING_BASE})"""
PREVIEW = f"SELECT * FROM ({wide_base_sql(EVENTS)}) ORDER BY id LIMIT 5"
