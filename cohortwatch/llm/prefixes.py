"""Prefix filtering for skewed buckets of texts that overlap heavily without matching, such as templated pages.

All sets use one global element order, least frequent first. The overlap of two sets is bounded by the elements each has
left from their first common element onward, so a set is indexed only by its prefix, and in each bucket it can only
match sets up to a maximum size, its `reach` (Xiao et al., "Efficient similarity joins for near duplicate
detection", 2008). Page-specific elements sort first and fill the prefix, so the template's buckets stay empty.
The filter has no false negatives: a pair that meets the threshold always shares a bucket.
"""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import DataFrame

from cohortwatch.functions.sql import exprs
from cohortwatch.operators.skew import LookupTable
from cohortwatch.runtime import materialize


def prefix_postings(sets: DataFrame, threshold: Fraction) -> DataFrame:
    """Index each `node` by the prefix of its `elements`. A `bucket`'s `hub` is its member with the largest `reach`."""
    numerator, denominator = threshold.as_integer_ratio()
    elements = sets.selectExpr(
        "node", "CAST(size(elements) AS BIGINT) AS size", "explode(elements) AS bucket"
    )
    shared_elements = LookupTable.of(
        elements.groupBy("bucket").count().where("count > 1"), "shared-elements"
    )
    min_overlap_expr = f"(size * {numerator} + {denominator - 1}) DIV {denominator}"
    postings = materialize(
        shared_elements.onto(elements, "bucket", "inner")
        .groupBy("node", "size")
        .agg(
            *exprs(
                "sort_array(collect_list(struct(count, bucket))).bucket AS buckets",
                "count(*) AS n_shared",
            )
        )
        .selectExpr(
            "*",
            f"CAST(greatest(n_shared - {min_overlap_expr} + 1, 0) AS INT) AS prefix",
        )
        .selectExpr(
            "node",
            "size",
            "n_shared",
            "posexplode(slice(buckets, 1, prefix)) AS (place, bucket)",
        )
        .selectExpr(
            "node",
            "size",
            "bucket",
            f"(n_shared - place) * {numerator + denominator} DIV {numerator} - size AS reach",
        ),
        "prefixes",
    )
    bucket_stats = postings.groupBy("bucket").agg(
        *exprs(
            "min(size) AS smallest",
            "max(struct(reach, node)) AS longest",
            "count(*) AS members",
        )
    )
    return (
        LookupTable.of(
            bucket_stats.where("members > 1 AND smallest <= longest.reach"),
            "prefix-buckets",
        )
        .onto(postings, "bucket", "inner")
        .where("reach >= smallest AND size <= longest.reach")
        .selectExpr("node", "bucket", "members", "longest.node AS hub")
    )
