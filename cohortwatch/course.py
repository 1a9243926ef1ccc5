"""Course domain model: attendance statuses, roster columns, the two item types and the programme."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime, timedelta

# Attendance status values used by the platform.
LIVE = "EN VIVO"
RECORDED = "GRABACIÓN"
ABSENT = "SIN ASISTENCIA"
STATES = (LIVE, RECORDED, ABSENT)

# Roster columns and their types.
ROSTER_TYPES = {
    "id": "bigint",
    "name": "string",
    "username": "string",
    "email": "string",
    "pregunta_1": "boolean",
    "pregunta_2": "string",
    "pregunta_3": "int",
    "encuesta_inicial": "int",
    "encuesta_final": "int",
}
PERSONAL_COLUMNS = ("id", "name", "username", "email")
ANSWER_PREFIX = "pregunta"
ANSWER_COLUMNS = ("pregunta_1", "pregunta_2", "pregunta_3")
SURVEY_FLAGS = ("encuesta_inicial", "encuesta_final")

# Component weights of the 100-point completion score.
SESSION_POINTS = 40
ASSIGNMENT_POINTS = 50
POINTS_PER_SURVEY = 5


@dataclass(frozen=True)
class Track:
    """An item type, with its log schema and the columns it adds to the monitoring base.

    `positive` and `valid` are SQL predicates on a log row. `positive` excludes explicit absences;
    `valid` accepts only the values allowed in a sparse log.
    """

    kind: str
    log_name: str
    item_column: str
    value_column: str
    value_type: str
    positive: str
    valid: str
    points: int
    count_column: str
    rate_column: str
    pending_column: str
    detail_suffix: str

    @property
    def log_types(self) -> dict[str, str]:
        """The required log columns for this track and their types, in file order."""
        return {
            "evento_id": "string",
            "estudiante_id": "bigint",
            self.item_column: "int",
            self.value_column: self.value_type,
            "timestamp": "timestamp_ntz",
        }

    def item_name(self, number: int) -> str:
        """Return the item name used in column headers and pending lists, such as `sesion_2`."""
        return f"{self.kind}_{number}"


SESSIONS = Track(
    kind="sesion",
    log_name="sesiones",
    item_column="sesion_num",
    value_column="tipo_asistencia",
    value_type="string",
    positive=f"tipo_asistencia <> '{ABSENT}'",
    valid=f"tipo_asistencia IN ('{LIVE}', '{RECORDED}')",
    points=SESSION_POINTS,
    count_column="sesiones_asistidas",
    rate_column="pct_asistencia",
    pending_column="sesiones_no_vistas",
    detail_suffix="tipo",
)
ASSIGNMENTS = Track(
    kind="trabajo",
    log_name="trabajos",
    item_column="trabajo_num",
    value_column="entregado",
    value_type="boolean",
    positive="entregado",
    valid="entregado",
    points=ASSIGNMENT_POINTS,
    count_column="trabajos_entregados",
    rate_column="pct_entrega",
    pending_column="trabajos_no_avalados",
    detail_suffix="entregado",
)
TRACKS = (SESSIONS, ASSIGNMENTS)


@dataclass(frozen=True)
class Programme:
    """A course's item counts and schedule. Timestamps are timezone-naive.

    Sessions are evenly spaced from `start` to `end`. An event is on time if it falls within
    `allowance` of its session.
    """

    sessions: int = 10
    assignments: int = 10
    start: datetime = datetime(2024, 2, 5, 9, 0)
    end: datetime = datetime(2024, 3, 31, 20, 0)
    allowance: timedelta = timedelta(days=2)

    def __post_init__(self) -> None:
        if self.sessions < 0 or self.assignments < 0:
            raise ValueError("A programme cannot have a negative number of items")
        if self.start >= self.end:
            raise ValueError(
                f"The programme must start before it ends: {self.start} to {self.end}"
            )
        if self.allowance < timedelta(0):
            raise ValueError("The allowance cannot be negative")

    @property
    def totals(self) -> dict[Track, int]:
        """The number of items in each track."""
        return {SESSIONS: self.sessions, ASSIGNMENTS: self.assignments}

    @property
    def all_items(self) -> dict[Track, range]:
        """The item numbers of each track."""
        return {track: self.items(track) for track in TRACKS}

    def total(self, track: Track) -> int:
        """Return the number of items in a track."""
        return self.totals[track]

    def items(self, track: Track) -> range:
        """Return a track's item numbers, starting at 1."""
        return range(1, self.total(track) + 1)

    def item_names(self, *tracks: Track) -> list[str]:
        """Return item names in programme order for the given tracks (both by default)."""
        return [
            track.item_name(n) for track in tracks or TRACKS for n in self.items(track)
        ]


STANDARD_PROGRAMME = Programme()
LEGACY_PROGRAMME = Programme(sessions=8, assignments=4)
