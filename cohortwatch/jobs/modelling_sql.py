"""DuckDB SQL equivalents of the jobs in `jobs.modelling` that can be expressed in SQL."""

from cohortwatch.jobs.common_sql import MID_COURSE, events_before
from cohortwatch.jobs.progress_sql import session_transitions

FINAL_SURVEY_WEIGHTS = """
    WITH RECURSIVE classes AS MATERIALIZED (
        SELECT id, encuesta_final, unnest([0, 1, 2]) AS turn, unnest([
                   coalesce(pregunta_1::VARCHAR, 'none'),
                   if(pregunta_3 BETWEEN 1 AND 5, pregunta_3::VARCHAR, 'other'),
                   (EXISTS (SELECT 1 FROM trabajos WHERE estudiante_id = id))::VARCHAR
               ]) AS class
        FROM estudiantes
    ), sized AS MATERIALIZED (
        SELECT id, turn, class, count(*) OVER (PARTITION BY turn, class) AS wanted FROM classes
    ), raked(id, step, weight) AS (
        SELECT id, 0, 1::DOUBLE FROM estudiantes WHERE encuesta_final = 1
        UNION ALL
        SELECT r.id, step + 1, weight * wanted / sum(weight) OVER (PARTITION BY class)
        FROM raked r JOIN sized s ON s.id = r.id AND turn = step % 3 WHERE step < 60
    )
    SELECT id, weight FROM raked WHERE step = 60"""

ATTENDANCE_FORECAST = f"""
    WITH RECURSIVE states(state) AS (
        VALUES ('EN VIVO'), ('GRABACIÓN'), ('SIN ASISTENCIA')
    ), moves AS MATERIALIZED (
        SELECT * FROM {session_transitions(events_before(MID_COURSE))} WHERE sesion_num <= 4
    ), chances AS MATERIALIZED (
        SELECT a.state AS origin, b.state AS target,
               coalesce(avg((to_state = b.state)::INT), (a.state = b.state)::INT) AS chance
        FROM states a CROSS JOIN states b LEFT JOIN moves ON from_state = a.state GROUP BY a.state, b.state
    ), projected(sesion_num, session_state, expected_students) AS (
        SELECT 5, state, (SELECT count(*) FROM moves WHERE sesion_num = 4 AND to_state = state)::DOUBLE FROM states
        UNION ALL
        SELECT sesion_num + 1, target, sum(expected_students * chance)
        FROM projected JOIN chances ON origin = session_state WHERE sesion_num < 10 GROUP BY sesion_num, target
    )
    SELECT * FROM projected WHERE sesion_num > 5"""
