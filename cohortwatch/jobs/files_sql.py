"""DuckDB SQL equivalents of the jobs in `jobs.files`."""

from cohortwatch.jobs.common_sql import (
    SCENARIO_EVENTS,
    STAGE_EVENTS,
    format_iso_time,
    parse_iso_time,
    common_labels,
)

_FIELD_PATTERN = '"(?:[^"]|"")*"|[^",]*'

_SPLIT_LINES = f"""(
    SELECT archivo, linea, texto,
           CASE WHEN regexp_full_match(texto, '(?:{_FIELD_PATTERN})(?:,(?:{_FIELD_PATTERN}))*') THEN [
               nullif(CASE WHEN f[1] = '"' THEN replace(f[2:-2], '""', '"') ELSE f END, '')
               FOR f IN regexp_extract_all(texto || ',', '({_FIELD_PATTERN}),', 1)
           ] END AS fields
    FROM lineas_csv)"""


def _try_cast_strict(expr: str, data_type: str) -> str:
    if data_type == "VARCHAR":
        return expr
    if data_type == "TIMESTAMP":
        return parse_iso_time(expr)
    format_check = (
        f"lower({expr}) IN ('true', 'false')"
        if data_type == "BOOLEAN"
        else f"regexp_full_match({expr}, '-?[0-9]+')"
    )
    return f"CASE WHEN {format_check} THEN try_cast({expr} AS {data_type}) END"


def _parse_csv_sql(family: str, **column_types: str) -> str:
    raw_columns = ", ".join(
        f"l.fields[list_position(h.fields, '{name}')] AS text_{name}"
        for name in column_types
    )
    cast_exprs = {
        name: _try_cast_strict(f"text_{name}", data_type)
        for name, data_type in column_types.items()
    }
    type_checks = " AND ".join(
        f"(text_{name} IS NULL OR {expr} IS NOT NULL)"
        for name, expr in cast_exprs.items()
    )
    typed_columns = ", ".join(
        f"CASE WHEN accepted THEN {expr} END AS {name}"
        for name, expr in cast_exprs.items()
    )
    return f"""(
        SELECT archivo, linea, coalesce(well_formed AND {type_checks}, false) AS accepted, {typed_columns}
        FROM (
            SELECT l.archivo, l.linea, {raw_columns},
                   len(l.fields) = len(h.fields) AND list_has_all(h.fields, {list(column_types)}) AS well_formed
            FROM {_SPLIT_LINES} l LEFT JOIN {_SPLIT_LINES} h ON h.archivo = l.archivo AND h.linea = 1
            WHERE l.linea <> 1 AND starts_with(l.archivo, '{family}_')))"""


ROSTER_CSV_INGEST = "SELECT * FROM " + _parse_csv_sql(
    "estudiantes",
    id="BIGINT",
    name="VARCHAR",
    username="VARCHAR",
    email="VARCHAR",
    pregunta_1="BOOLEAN",
    pregunta_2="VARCHAR",
    pregunta_3="INT",
    encuesta_inicial="INT",
    encuesta_final="INT",
)

_LOG_TYPES = {
    "evento_id": "VARCHAR",
    "estudiante_id": "BIGINT",
    "timestamp": "TIMESTAMP",
}

EVENT_CSV_INGEST = f"""
    SELECT archivo, linea, 'sesion' AS kind, accepted, evento_id, estudiante_id, sesion_num AS item_num,
           tipo_asistencia, NULL::BOOLEAN AS entregado, timestamp AS event_time
    FROM {_parse_csv_sql("sesiones", sesion_num="INT", tipo_asistencia="VARCHAR", **_LOG_TYPES)}
    UNION ALL
    SELECT archivo, linea, 'trabajo', accepted, evento_id, estudiante_id, trabajo_num, NULL, entregado, timestamp
    FROM {_parse_csv_sql("trabajos", trabajo_num="INT", entregado="BOOLEAN", **_LOG_TYPES)}"""

CSV_SCHEMA_INFERENCE = f"""
    WITH columns AS (
        SELECT archivo, texto, len(fields) AS width, unnest(fields) AS column_name,
               generate_subscripts(fields, 1) AS place
        FROM {_SPLIT_LINES} WHERE linea = 1
    ), classed AS (
        SELECT c.archivo, column_name, l.fields[place] AS text,
               CASE WHEN l.linea IS NULL THEN NULL
                    WHEN text IS NULL THEN 'null'
                    WHEN {_try_cast_strict("text", "BIGINT")} IS NOT NULL THEN 'bigint'
                    WHEN {_try_cast_strict("text", "BOOLEAN")} IS NOT NULL THEN 'boolean'
                    WHEN {_try_cast_strict("text", "TIMESTAMP")} IS NOT NULL THEN 'timestamp'
                    ELSE 'string' END AS class
        FROM columns c
        LEFT JOIN {_SPLIT_LINES} l ON l.archivo = c.archivo AND l.texto <> c.texto AND len(l.fields) = c.width
        WHERE column_name IS NOT NULL
    )
    SELECT split_part(archivo, '_', 1) AS family, column_name, count(DISTINCT archivo) AS n_files,
           count(*) FILTER (class = 'null') AS n_null, count(*) FILTER (class = 'bigint') AS n_bigint,
           count(*) FILTER (class = 'boolean') AS n_boolean, count(*) FILTER (class = 'timestamp') AS n_timestamp,
           count(*) FILTER (class = 'string') AS n_string,
           CASE WHEN count(DISTINCT nullif(class, 'null')) = 1 THEN min(nullif(class, 'null'))
                ELSE 'string' END AS inferred_type
    FROM classed GROUP BY ALL"""

ROSTER_CSV_EXPORT = "SELECT * FROM estudiantes"

SCENARIO_LOG_EXPORT = f"""
    SELECT CASE kind WHEN 'sesion' THEN 'sesiones_' ELSE 'trabajos_' END || escenario AS folder,
           nullif(evento_id, '') AS evento_id, estudiante_id, item_num,
           nullif(coalesce(tipo_asistencia, entregado::VARCHAR), '') AS value_text,
           {format_iso_time("timestamp")} AS time_text
    FROM {SCENARIO_EVENTS}"""

SCENARIO_SOURCES = f"""(
    SELECT label, label IN {common_labels(SCENARIO_EVENTS)} AS is_current,
           CASE WHEN label IN {common_labels(SCENARIO_EVENTS)} THEN label
                WHEN legacy IN {common_labels(STAGE_EVENTS)} THEN legacy END AS source_label
    FROM (VALUES ('base', 'momento_2_final'), ('optimista', 'momento_2_optimista'),
                 ('pesimista', 'momento_2_pesimista'), ('ordenado', 'momento_2_ordenado')) v(label, legacy))"""

RESOLVED_EVENTS = f"""(
    SELECT label, e.* FROM {SCENARIO_SOURCES} JOIN {SCENARIO_EVENTS} e ON escenario = source_label
    WHERE is_current
    UNION ALL
    SELECT label, e.* FROM {SCENARIO_SOURCES} JOIN {STAGE_EVENTS} e ON escenario = source_label
    WHERE NOT is_current AND positive)"""

SCENARIO_SCAN = f"""
    SELECT label AS escenario, e.escenario AS source_label, kind, evento_id, estudiante_id, item_num,
           tipo_asistencia, entregado, timestamp AS event_time
    FROM {RESOLVED_EVENTS} e"""

LEGACY_LOG_MIGRATION = f"""
    SELECT escenario, kind, evento_id, estudiante_id, item_num, tipo_asistencia, timestamp AS event_time
    FROM {STAGE_EVENTS} WHERE positive"""
