"""Load the platform's paginated JSON event feed into typed logs, handling schema evolution.

Each record is parsed once, as a VARIANT. Each log column is read from the first matching path across schema versions,
and must pass a strict cast. All other fields are kept as a VARIANT, with their original names and types.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from cohortwatch.course import TRACKS, Track
from cohortwatch.functions.csv_fields import try_cast_strict
from cohortwatch.functions.sql import exprs, literal_list, map_lookup
from cohortwatch.functions.variants import (
    format_variant,
    get_nested_field,
    variant_to_map,
    drop_nested_field,
)
from cohortwatch.operators.columns import with_exprs
from cohortwatch.operators.logs import Logs, per_track_expr, before_cutoff_expr
from cohortwatch.plans.monitoring import build_monitoring_base
from cohortwatch.sources.folders import section, write_table
from cohortwatch.sources.pages import read_pages

# The first schema version is flat and uses the logs' column names. The second version moved these fields.
RELOCATED_FIELDS = {"estudiante_id": ("alumno", "id"), "timestamp": ("fecha",)}
REQUIRED_FIELDS = ("evento_id", "recibido")


@dataclass(frozen=True)
class FeedLoadResult:
    """The stored result of loading a feed. `records` has the columns returned by `parse_records`."""

    records: DataFrame

    def logs(self) -> Logs:
        """Return the typed logs, including each row's `page` and `unknown` fields."""
        return Logs.unstacked(
            self.records.where("section = 'clean'"), "page", "unknown"
        )

    def events(self) -> DataFrame:
        """Return each distinct event with its occurrence count and its unknown fields as a string."""
        value_columns = (
            "estudiante_id",
            "item_num",
            "tipo_asistencia",
            "entregado",
            "event_time",
            "recibido",
        )
        clean_records = self.records.where("section = 'clean'")
        clean_records = clean_records.selectExpr(
            "*",
            "timestamp AS event_time",
            f"{format_variant('unknown')} AS unknown_fields",
        )
        event_counts = clean_records.groupBy(
            "kind", "evento_id", *value_columns, "unknown_fields"
        ).agg(*exprs("count(*) AS n_copies"))
        return event_counts.select(
            "kind", "evento_id", "n_copies", *value_columns, "unknown_fields"
        )

    def quarantine(self) -> DataFrame:
        """Return the malformed records with their page and error code."""
        return self.records.where("section = 'quarantine'").select(
            "page", "record", "fault"
        )


def load_feed(
    spark: SparkSession, feed_dir: str, out_dir: str, cutoff: date | str | None = None
) -> FeedLoadResult:
    """Write a feed's typed logs and quarantined records to `<out_dir>/events` in one pass over the pages.

    With a cutoff, only events before that day are loaded, and pages with no such events are skipped.
    """
    records = parse_records(read_pages(spark, feed_dir, cutoff))
    if cutoff is not None:
        records = records.where(f"fault IS NOT NULL OR {before_cutoff_expr(cutoff)}")
    with_section = records.selectExpr("*", section("fault IS NOT NULL"))
    return FeedLoadResult(
        write_table(with_section, f"{out_dir}/events", ["section", "kind"])
    )


def build_base_from_feed(
    roster: DataFrame, feed_dir: str, out_dir: str, cutoff: date | str | None = None
) -> tuple[FeedLoadResult, DataFrame]:
    """Load a feed and write the roster's monitoring base to `<out_dir>/base`. Return the load result and the base."""
    feed = load_feed(roster.sparkSession, feed_dir, out_dir, cutoff)
    return feed, write_table(
        build_monitoring_base(roster, feed.logs()), f"{out_dir}/base"
    )


def parse_records(records: DataFrame) -> DataFrame:
    """Parse each `record` of a `log` and `page` into a row of the stacked logs, or flag it with an error code.

    Missing fields become null, and numbers and booleans may be encoded as strings. `unknown` is an object of all other
    fields, or null. A malformed record keeps its raw text, with the first error found in `fault`.
    """
    types = {
        name: data_type
        for track in TRACKS
        for name, data_type in _expected_types(track).items()
    }
    expected_names = per_track_expr(
        lambda track: f"array({literal_list(_expected_types(track))})"
    )
    field_exprs = {}
    unknown_expr = f"map_filter(fields, (name, value) -> NOT array_contains({expected_names}, name))"
    for name in types:
        field_exprs[name] = flat_expr = (
            f"IF(array_contains({expected_names}, '{name}'), {get_nested_field('fields', [name])}, NULL)"
        )
        if name in RELOCATED_FIELDS:
            field_exprs[name] = (
                f"coalesce({flat_expr}, {get_nested_field('fields', RELOCATED_FIELDS[name])})"
            )
            unknown_expr = drop_nested_field(
                unknown_expr, RELOCATED_FIELDS[name], unless=f"{flat_expr} IS NOT NULL"
            )

    def cast_field(name: str) -> str:
        if types[name] == "string":
            return f"IF(schema_of_variant(_{name}) = 'STRING', CAST(_{name} AS STRING), NULL)"
        return try_cast_strict(f"CAST(_{name} AS STRING)", types[name])

    def is_required_or_present(name: str) -> str:
        return (
            "true"
            if name in REQUIRED_FIELDS
            else f"_{name} IS NOT NULL AND NOT is_variant_null(_{name})"
        )

    field_error_cases = " ".join(
        f"WHEN {name} IS NULL AND {is_required_or_present(name)} THEN 'bad_{name}'"
        for name in types
    )
    error_expr = f"CASE WHEN kind IS NULL THEN 'bad_page' WHEN fields IS NULL THEN 'not_an_object' {field_error_cases} END"
    kind_expr = map_lookup("log", {track.log_name: track.kind for track in TRACKS})
    # The generator prevents downstream filters from re-parsing the record for every column they reference.
    parse_expr = f"explode(array({variant_to_map('try_parse_json(record)')}))"
    parsed = records.selectExpr("*", f"{kind_expr} AS kind", f"{parse_expr} AS fields")
    extracted = with_exprs(
        parsed,
        {f"_{name}": expr for name, expr in field_exprs.items()}
        | {"unknown": unknown_expr},
    )
    validated = with_exprs(
        extracted, {name: cast_field(name) for name in types}
    ).selectExpr("*", f"{error_expr} AS fault")
    return validated.selectExpr(
        "kind",
        "evento_id",
        "estudiante_id",
        f"{per_track_expr(lambda track: track.item_column)} AS item_num",
        *(track.value_column for track in TRACKS),
        "timestamp",
        "recibido",
        "IF(size(unknown) > 0, to_variant_object(unknown), NULL) AS unknown",
        "page",
        "IF(fault IS NULL, NULL, record) AS record",
        "fault",
    )


def _expected_types(track: Track) -> dict[str, str]:
    return track.log_types | {"recibido": "timestamp_ntz"}
