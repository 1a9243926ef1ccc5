"""Generate a course dataset full of the edge cases its schemas allow. All names, texts and errors are synthetic.

A third of the rows belong to one account, a third of the live log rows duplicate one event, any
optional value may be null, and timestamps are drawn from a few boundary values so that ties are common.
"""

from __future__ import annotations

from collections.abc import Collection
from datetime import datetime, timedelta
from pathlib import Path
from random import Random

import pyarrow as pa
import pyarrow.parquet as pq

from cohortwatch.course import ROSTER_TYPES, SESSIONS, TRACKS, Track

ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "string": pa.string(),
    "boolean": pa.bool_(),
    "timestamp_ntz": pa.timestamp("us"),
}

HOT_STUDENT_ID = 7
STUDENT_IDS = [-5, 0, *range(1, 25), 2**40, 2**63 - 1]
UNKNOWN_STUDENT_IDS = [None, 900, 901]
INACTIVE_STUDENT_IDS = [50, 51]

STATUSES = [
    *["EN VIVO", "GRABACIÓN"] * 9,
    "SIN ASISTENCIA",
    None,
    "",
    "en vivo",
    "EN VIVO ",
    "GRABACIÓN",
]
FLAGS = [True, True, True, False, None]
TEXTS = [
    None,
    "",
    " ",
    'Ñu, "él" \\ y\tmás ',
    "dos\nlíneas\r\ny\rotra",
    "🙂 é",
    '""',
    "#1",
    "NULL",
    "a" * 30_000,
]

BASE_TIMESTAMPS = [
    datetime(2024, 1, 1),
    datetime(2024, 2, 5, 9),
    datetime(2024, 2, 12),
    datetime(2024, 2, 19),
    datetime(2024, 2, 20),
    datetime(2024, 3, 4),
    datetime(2024, 3, 10, 2, 30),
    datetime(2024, 3, 31, 20),
]
OFFSETS = [
    timedelta(0),
    timedelta(minutes=30),
    timedelta(hours=48),
    timedelta(hours=168),
]
TIME_JITTERS = [timedelta(microseconds=micros) for micros in (0, 0, -1, 1, 250_000)]
INVALID_TIMESTAMPS = [
    "",
    "ayer",
    "2024-02-30T10:00:00",
    "2024-02-05 09:00:00",
    "2024-02-05T24:00:00",
    "2024-02-05T09:00:00Z",
]
BAD_FIELDS = [
    '"open',
    'a"b',
    '"a"b',
    " 7",
    "+7",
    "7.0",
    "9" * 20,
    "2147483648",
    "sí",
    "TRUE",
    '""',
    "",
    "x,y",
]

SPARSE_LABELS = {
    "sesion": ["base", "optimista", "intensivo", "ordenado"],
    "trabajo": ["base", "optimista", "intensivo", "pesimista"],
}
DENSE_LABELS = [
    "momento_0_inicio",
    "momento_1_medio",
    "momento_2_final",
    "momento_2_pesimista",
    "",
    "it's/odd",
]


def write_course(
    output_dir: Path, filled: Collection[str] | None = None, seed: int = 1
) -> str:
    """Write all ten tables as Parquet files. If `filled` is given, tables not listed in it are empty."""
    for name, (types, rows) in _CourseGenerator(seed).tables().items():
        schema = pa.schema(
            {column: ARROW_TYPES[sql_type] for column, sql_type in types.items()}
        )
        records = (
            [dict(zip(types, row)) for row in rows]
            if filled is None or name in filled
            else []
        )
        pq.write_table(
            pa.Table.from_pylist(records, schema), output_dir / f"{name}.parquet"
        )
    return str(output_dir)


class _CourseGenerator(Random):
    def tables(self) -> dict[str, tuple[dict[str, str], list]]:
        tables = {
            "estudiantes": (
                ROSTER_TYPES,
                [
                    self.enrolled(student_id)
                    for student_id in STUDENT_IDS + INACTIVE_STUDENT_IDS
                ],
            ),
            "encuestas": self.survey_submissions(),
            "inscripciones": self.forms(),
            "lineas_csv": (
                {"archivo": "string", "linea": "bigint", "texto": "string"},
                self.uploads(),
            ),
        }
        for track in TRACKS:
            live_rows = [(*self.event(track, 10), self.moment()) for _ in range(450)]
            sparse_rows = [
                (*self.event(track, 10), self.choice(SPARSE_LABELS[track.kind]))
                for _ in range(400)
            ]
            dense_rows = [
                (*self.event(track, 8)[:4], self.time_text(), self.choice(DENSE_LABELS))
                for _ in range(900)
            ]
            tables |= {
                track.log_name: (
                    track.log_types | {"recibido": "timestamp_ntz"},
                    self.copied(live_rows + live_rows[:1] * 250),
                ),
                f"{track.log_name}_escenario": (
                    track.log_types | {"escenario": "string"},
                    self.copied(sparse_rows),
                ),
                f"{track.log_name}_momento": (
                    track.log_types | {"timestamp": "string", "escenario": "string"},
                    self.copied(dense_rows),
                ),
            }
        return tables

    def copied(self, rows: list) -> list:
        rows = rows + self.sample(rows, len(rows) // 10)
        return self.sample(rows, len(rows))

    def maybe(self, value):
        return None if self.random() < 0.1 else value

    def student(self) -> int | None:
        return (
            HOT_STUDENT_ID
            if self.random() < 1 / 3
            else self.choice(STUDENT_IDS + UNKNOWN_STUDENT_IDS)
        )

    def moment(self) -> datetime:
        return (
            self.choice(BASE_TIMESTAMPS)
            + self.choice(OFFSETS)
            + self.choice(TIME_JITTERS)
        )

    def time_text(self) -> str | None:
        return self.maybe(
            self.choice(INVALID_TIMESTAMPS)
            if self.random() < 0.1
            else self.moment().isoformat()
        )

    def event_id(self) -> str:
        return f"{self.choice('aZé')}{self.getrandbits(60):x}"

    def event(self, track: Track, n_items: int) -> tuple:
        item_num = self.choice(
            [*range(1, n_items + 1)] * 3 + [None, -1, 0, n_items + 2]
        )
        value = self.choice(STATUSES if track == SESSIONS else FLAGS)
        return (
            self.event_id(),
            self.student(),
            item_num,
            value,
            self.maybe(self.moment()),
        )

    def answers(self) -> tuple:
        return (
            self.choice(FLAGS),
            self.choice(TEXTS),
            self.choice([1, 2, 3, 4, 5, 0, 99, None]),
        )

    def enrolled(self, student_id: int | None) -> tuple:
        username = self.choice(
            [None, "", *[f"u{self.randrange(20)}", f" U{self.randrange(20)}"] * 3]
        )
        email = self.choice(
            [
                None,
                " ",
                "u3",
                "a@",
                "a@b@ Aula.example ",
                *[f"m{self.randrange(20)}@red.example"] * 6,
            ]
        )
        flags = [self.choice([0, 0, 1, 1, 1, 2, -3, None]) for _ in range(2)]
        return (
            student_id,
            self.choice(TEXTS[:-1]),
            username,
            email,
            *self.answers(),
            *flags,
        )

    def survey_submissions(self) -> tuple[dict[str, str], list]:
        types = {
            "evento_id": "string",
            "estudiante_id": "bigint",
            "encuesta": "string",
            "timestamp": "timestamp_ntz",
        }
        surveys = ["inicial", "final", "Final", " inicial", None]
        rows = [
            (
                self.event_id(),
                self.student(),
                self.choice(surveys),
                self.maybe(self.moment()),
            )
            for _ in range(90)
        ]
        return types, self.copied(rows)

    def forms(self) -> tuple[dict[str, str], list]:
        types = {
            "solicitud_id": "bigint",
            "estudiante_id": "bigint",
            "nombre": "string",
            "apellido": "string",
        }
        types |= {
            column: ROSTER_TYPES[column]
            for column in ("pregunta_1", "pregunta_2", "pregunta_3")
        }
        types |= {"baja": "boolean", "enviado": "timestamp_ntz"}
        names = [None, "", "  ", " Ána María ", "Éder", "de la O-Ñu", "🙂x", "\tTab"]
        rows = [
            (form_id, self.student(), *self.choices(names, k=2), *self.answers())
            + (
                self.choice([True, False, False, None]),
                self.maybe(self.choice(BASE_TIMESTAMPS[:3])),
            )
            for form_id in self.sample(range(1000), 70)
        ]
        return types, rows

    def uploads(self) -> list:
        datasets = {
            "estudiantes": (ROSTER_TYPES, lambda: self.enrolled(self.student()))
        }
        datasets |= {
            track.log_name: (track.log_types, lambda track=track: self.event(track, 10))
            for track in TRACKS
        }
        lines = [("notas.csv", 1, "a,b"), ("notas.csv", 2, "1,true")]
        lines += [("sesionesX.csv", 1, "a"), ("sesionesX.csv", 2, "")]
        for dataset, (types, make_row) in datasets.items():
            columns = list(types)
            headers = [
                columns,
                columns[::-1],
                [*columns, "literal"],
                [*columns, columns[1]],
                ["", *columns],
                columns[1:],
            ]
            for file_index, header in enumerate(headers):
                texts = [
                    ",".join(header),
                    *(
                        self.line(header, dict(zip(columns, make_row())))
                        for _ in range(45)
                    ),
                ]
                lines += [
                    (f"{dataset}_{file_index}.csv", line_num, text)
                    for line_num, text in enumerate(texts, start=1)
                ]
            data_line = self.line(columns, {})
            lines += [
                (f"{dataset}_no header.csv", 2, ",".join(columns)),
                (f"{dataset}_no header.csv", 3, data_line),
                (f"{dataset}_null+header.csv", 1, None),
                (f"{dataset}_null+header.csv", 2, data_line),
                (
                    f"{dataset}_sólo.csv",
                    1,
                    ",".join(f'"{column}"' for column in columns),
                ),
            ]
        return self.sample(lines, len(lines))

    def line(self, header: list[str], values: dict) -> str | None:
        fields = [self.field(values.get(column)) for column in header]
        if self.random() < 0.25:
            fields[self.randrange(len(fields))] = self.choice(
                BAD_FIELDS + INVALID_TIMESTAMPS
            )
        return self.choice(
            [None, "", ",".join(header), ",".join(fields[1:]), *[",".join(fields)] * 30]
        )

    def field(self, value) -> str:
        text = (
            value.isoformat()
            if isinstance(value, datetime)
            else "" if value is None else str(value)
        )
        text = text.replace("\n", " ").replace("\r", " ")
        needs_quotes = '"' in text or "," in text or self.random() < 0.1
        return '"' + text.replace('"', '""') + '"' if needs_quotes else text
