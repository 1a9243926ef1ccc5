"""DuckDB SQL for the rules that several results share.

These statements favour the plain way to say a result, with grids and windows, over the way the
jobs compute it. That is what makes them an independent check.
"""

KINDS = ("sesion", "trabajo")
ATTENDED = "('EN VIVO', 'GRABACIÓN')"
EARLY_REVIEW = "TIMESTAMP '2024-02-20'"
MID_COURSE = "TIMESTAMP '2024-03-04'"
COURSE_START = "TIMESTAMP '2024-02-05 09:00:00'"
COURSE_END = "TIMESTAMP '2024-03-31 20:00:00'"


def percent(count: str, total: str) -> str:
    """100 × count / total, rounded half up to one decimal."""
    return f"CASE WHEN {total} > 0 THEN floor(1000::DOUBLE * {count} / {total} + 0.5) / 10 END"


def scheduled_time(item: str) -> str:
    """When an item of the standard programme is scheduled."""
    return f"({COURSE_START} + to_seconds(({item} - 1) * 532400))"


def parse_iso_time(text: str) -> str:
    """Text as a time if it is a real ISO time."""
    pattern = r"\d{4}-\d\d-\d\dT([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?"
    is_iso = f"regexp_full_match({text}, '{pattern}') AND {text} >= '0001'"
    return f"CASE WHEN {is_iso} THEN try_cast({text} AS TIMESTAMP) END"


def format_iso_time(moment: str) -> str:
    """A time as ISO text, without a fraction of zero."""
    return f"replace(strftime({moment}, '%Y-%m-%dT%H:%M:%S.%f'), '.000000', '')"


def uniform(key: str, purpose: str) -> str:
    """The number in [0, 1) that a key draws with seed 42."""
    return f"(('0x' || left(md5('42:{purpose}:' || {key}), 8))::BIGINT / 4294967296)"


def stacked(suffix: str = "") -> str:
    """A pair of logs as one table with `kind`, `item_num`, `positive` and `valid`, and typed times."""
    time = parse_iso_time("timestamp") if suffix == "_momento" else "timestamp"
    extra = "escenario" if suffix else "recibido"
    return f"""(
        SELECT 'sesion' AS kind, evento_id, estudiante_id, sesion_num AS item_num, tipo_asistencia,
               {time} AS timestamp, {extra}, NULL::BOOLEAN AS entregado,
               coalesce(tipo_asistencia <> 'SIN ASISTENCIA', false) AS positive,
               coalesce(tipo_asistencia IN {ATTENDED}, false) AS valid
        FROM sesiones{suffix}
        UNION ALL
        SELECT 'trabajo', evento_id, estudiante_id, trabajo_num, NULL, {time}, {extra}, entregado,
               coalesce(entregado, false), coalesce(entregado, false)
        FROM trabajos{suffix})"""


EVENTS = stacked()
SCENARIO_EVENTS = stacked("_escenario")
STAGE_EVENTS = stacked("_momento")

STANDARD_ITEMS = """(
    SELECT kind, n::INT AS item_num FROM (VALUES ('sesion'), ('trabajo')) k(kind), range(1, 11) r(n))"""


def events_before(cutoff: str) -> str:
    """The course's events that are timed before a cutoff."""
    return f"(SELECT * FROM {EVENTS} WHERE timestamp < {cutoff})"


def student_item_cells(events: str = EVENTS, items: str = STANDARD_ITEMS) -> str:
    """Every roster student and item, with its first row's `status` and time, its `state`, and whether it is `done`."""
    return f"""(
        SELECT s.id, i.kind, i.item_num, i.kind || '_' || i.item_num AS item_name, f.timestamp AS first_at,
               coalesce(f.tipo_asistencia, 'SIN ASISTENCIA') AS status,
               CASE WHEN f.tipo_asistencia IN {ATTENDED} THEN f.tipo_asistencia ELSE 'SIN ASISTENCIA' END AS state,
               coalesce(f.kind = 'trabajo' OR f.valid, false) AS done
        FROM estudiantes s CROSS JOIN {items} i
        LEFT JOIN (
            SELECT * FROM {events}
            QUALIFY row_number() OVER (
                PARTITION BY kind, estudiante_id, item_num ORDER BY timestamp NULLS LAST, evento_id) = 1
        ) f ON f.estudiante_id = s.id AND f.kind = i.kind AND f.item_num = i.item_num)"""


def scores(events: str = EVENTS) -> str:
    """Every roster student's done items, `points` and `score` in the standard programme."""
    return f"""(
        SELECT id, count(*) FILTER (done AND kind = 'sesion') AS done_sessions,
               count(*) FILTER (done AND kind = 'trabajo') AS done_assignments,
               4 * done_sessions + 5 * done_assignments AS points,
               points + 5 * encuesta_inicial::BIGINT + 5 * encuesta_final::BIGINT AS score
        FROM {student_item_cells(events)} JOIN estudiantes USING (id)
        GROUP BY id, encuesta_inicial, encuesta_final)"""


def student_summaries(
    events: str, sessions: str, assignments: str, counted: str = "true"
) -> str:
    """Every account's counts, rates against the two totals, and activity span."""

    def count(kind: str, condition: str) -> str:
        return f"(sum(CASE WHEN {condition} THEN 1 ELSE 0 END) FILTER (kind = '{kind}'))::BIGINT"

    return f"""(
        SELECT * EXCLUDE (primera_actividad, ultima_actividad),
               {percent("sesiones_asistidas", sessions)} AS pct_asistencia,
               {percent("trabajos_entregados", assignments)} AS pct_entrega,
               primera_actividad, ultima_actividad
        FROM (
            SELECT estudiante_id, {count("sesion", counted)} AS sesiones_asistidas,
                   {count("sesion", "tipo_asistencia = 'EN VIVO'")} AS sesiones_en_vivo,
                   {count("sesion", "tipo_asistencia = 'GRABACIÓN'")} AS sesiones_grabacion,
                   {count("trabajo", counted)} AS trabajos_entregados,
                   min(timestamp) AS primera_actividad, max(timestamp) AS ultima_actividad
            FROM {events} WHERE estudiante_id IS NOT NULL GROUP BY estudiante_id))"""


def max_item_numbers(events: str = EVENTS) -> tuple[str, ...]:
    """The highest session and assignment numbers, at least 0."""
    return tuple(
        f"(SELECT greatest(max(item_num), 0) FROM {events} WHERE kind = '{kind}')"
        for kind in KINDS
    )


def common_labels(events: str) -> str:
    """The labels that both logs have."""
    return f"(SELECT escenario FROM {events} GROUP BY escenario HAVING count(DISTINCT kind) = 2)"
