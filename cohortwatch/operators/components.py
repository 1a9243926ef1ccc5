"""Connected components by iterative graph contraction.

Each node selects the lowest-hash member of its neighbourhood as its representative, and nodes that share
one are merged. Reseeding the hash each iteration shrinks the graph by a constant factor on average, so even a
long chain needs a logarithmic number of iterations (Bögeholz, Brand and Todor, "In-database connected
component analysis", 2020).
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from cohortwatch.functions.sql import exprs
from cohortwatch.operators.columns import with_exprs
from cohortwatch.operators.skew import LookupTable, lookup_join
from cohortwatch.runtime import materialize, temporary_steps


def connected_components(
    edges: DataFrame, expected_edges: int | None = None
) -> DataFrame:
    """Find the connected components of an undirected graph, given as an edge list with columns `a` and `b`.

    Returns each `node` that has an edge to another node, with its `component`, identified by one of the
    component's nodes. No step collects a whole neighbourhood or component in a single task.
    """
    with temporary_steps() as retain:
        remaining_edges, contractions = _deduplicate_edges(edges, expected_edges), []
        while remaining_edges.count:
            representatives = LookupTable.of(
                _pick_representatives(remaining_edges.rows, seed=len(contractions)),
                "component-picks",
                2 * remaining_edges.count,
            )
            partly_relabelled = relabel(
                remaining_edges.rows, "a", representatives.rows, representatives.small
            )
            remaining_edges = _deduplicate_edges(
                relabel(
                    partly_relabelled, "b", representatives.rows, representatives.small
                ),
                remaining_edges.count,
            )
            contractions.append(representatives)

        labels, is_small = remaining_edges.rows.toDF("node", "component").limit(0), True
        for representatives in reversed(contractions):
            labels, is_small = (
                relabel(representatives.rows, "component", labels, is_small),
                representatives.small,
            )
        return retain(materialize(labels, "components"))


def relabel(
    df: DataFrame, column: str, labels: DataFrame, is_small: bool | None = None
) -> DataFrame:
    """Replace each node in `column` with its `component` from `labels`. Unmatched nodes are unchanged."""
    lookup = labels.selectExpr(f"node AS {column}", "component AS _label")
    joined = lookup_join(df, lookup, [column], small=is_small)
    return with_exprs(joined, {column: f"coalesce(_label, {column})"}).selectExpr(
        *df.columns
    )


def _deduplicate_edges(edges: DataFrame, expected_edges: int | None) -> LookupTable:
    """Drop self-loops and duplicate edges, and materialize the result to truncate lineage between iterations."""
    canonical_edges = edges.where("a <> b").selectExpr(
        "least(a, b) AS a", "greatest(a, b) AS b"
    )
    return LookupTable.of(canonical_edges.distinct(), "component-edges", expected_edges)


def _pick_representatives(edges: DataFrame, seed: int) -> DataFrame:
    min_hash_endpoint = f"IF(xxhash64({seed}, a) <= xxhash64({seed}, b), a, b)"
    candidates = edges.selectExpr(
        "explode(array(a, b)) AS node", f"{min_hash_endpoint} AS candidate"
    )
    return candidates.groupBy("node").agg(
        *exprs(f"min_by(candidate, xxhash64({seed}, candidate)) AS component")
    )
