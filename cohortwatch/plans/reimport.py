"""Load detailed base exports with varying item columns into a single long-format table."""

from __future__ import annotations

import re
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from cohortwatch.course import TRACKS
from cohortwatch.functions.sql import literal, quoted
from cohortwatch.functions.times import parse_time
from cohortwatch.operators.logs import union_all
from cohortwatch.runtime import run_in_parallel, literal_table
from cohortwatch.sources.csv_files import read_csv

CELL_SCHEMA = """escenario string, id bigint, kind string, item_num int, value_text string,
                 event_time timestamp_ntz, n_items int"""
RAW_CELL_TYPE = (
    "STRUCT<kind: STRING, item_num: INT, value: STRING, time: STRING, n_items: INT>"
)


def read_detail_cells(
    spark: SparkSession, export_paths: Mapping[str, str]
) -> DataFrame:
    """Read and unpivot each label's CSV file or folder, keeping cells that have a value or a timestamp.

    An export's items are inferred from its header only. `n_items` is the number of items of the cell's kind.
    """

    def unpivot_export(label: str) -> DataFrame:
        export_df = read_csv(spark, export_paths[label], {"id": "bigint"})
        cell_exprs = []
        for track in TRACKS:
            pattern = re.compile(rf"{track.kind}_(-?\d+)_{track.detail_suffix}")
            value_cols = {
                int(match[1]): name
                for name in export_df.columns
                if (match := pattern.fullmatch(name))
            }
            for item, value_col in value_cols.items():
                time_col = quoted(f"{track.item_name(item)}_timestamp")
                cell_exprs.append(
                    f"struct('{track.kind}', {item}, {quoted(value_col)} AS v, {time_col} AS t, {len(value_cols)})"
                )
        return export_df.selectExpr(
            "id",
            f"inline(CAST(array({', '.join(cell_exprs)}) AS ARRAY<{RAW_CELL_TYPE}>))",
        ).selectExpr(
            f"{literal(label)} AS escenario",
            *("id", "kind", "item_num", "n_items"),
            "nullif(value, '') AS value_text",
            f"{parse_time('time')} AS event_time",
        )

    cells_df = union_all(
        [
            literal_table(spark, [], CELL_SCHEMA),
            *run_in_parallel(spark, unpivot_export, export_paths),
        ]
    )
    return cells_df.where("value_text IS NOT NULL OR event_time IS NOT NULL")
