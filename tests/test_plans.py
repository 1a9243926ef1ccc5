"""Test query plan structure and the storage of intermediate results."""

from __future__ import annotations

import re
from types import SimpleNamespace

import pytest

from cohortwatch import CourseTables, build_monitoring_base
from cohortwatch.functions.sql import literal
from cohortwatch.jobs.catalogue import JOBS
from cohortwatch.plans.monitoring import build_bases_by_label
from cohortwatch.runtime import (
    ADAPTIVE_CACHE_CONF,
    collect_at_most,
    cache_scoped,
    materialize,
    get_shared_folder,
    temporary_steps,
)
from cohortwatch.sources.folders import exists
from tests.support import get_data_dir


def get_query_plan(df, capsys) -> str:
    df.explain("formatted")
    return capsys.readouterr().out


def nodes(plan: str, node_name: str) -> int:
    return len(re.findall(rf"^\(\d+\) {node_name}\b", plan, re.MULTILINE))


def test_monitoring_base_scans_and_shuffles_each_input_once(spark, as_if_huge, capsys):
    tables = CourseTables(spark, get_data_dir("sf0.001"))
    plan = get_query_plan(
        build_monitoring_base(tables.roster(), tables.logs(), "2024-02-20", 10, 10),
        capsys,
    )
    assert (nodes(plan, "Scan parquet"), nodes(plan, "Exchange")) == (3, 3)
    assert plan.count("LessThan(timestamp,2024-02-20T00:00)") == 2
    assert "partial_min" in plan and "pregunta_2" not in plan and "recibido" not in plan


@pytest.mark.parametrize(
    ("name", "scans"),
    [
        ("monitoring_base_detail", 3),
        ("late_event_restatement", 3),
        ("stage_reconciliation", 2),
        ("log_quality_audit", 3),
        ("item_correlation", 3),
        ("retention_funnel", 3),
        ("pending_reminders", 3),
        ("survey_segment_means", 3),
        ("rolling_active_students", 2),
        ("expected_participation", 2),
    ],
)
def test_reports_scan_each_table_once_without_cross_joins(
    spark, as_if_huge, capsys, name, scans
):
    plan = get_query_plan(JOBS[name](spark, get_data_dir("sf0.001")), capsys)
    assert nodes(plan, "Scan parquet") == scans
    assert not re.search(
        "CartesianProduct|NestedLoopJoin|EvalPython|BroadcastExchange", plan
    )


def test_materialize_writes_to_shared_folder(spark):
    (file,) = materialize(spark.range(0, 3, 1, 1), "example").inputFiles()
    assert get_shared_folder(spark).removeprefix("file:") in file


def test_temporary_steps_deletes_only_intermediates_in_scope(spark):
    outside_df = materialize(spark.range(1), "outside")
    with temporary_steps() as keep:
        with temporary_steps() as keep_inner:
            inner_df = keep_inner(materialize(spark.range(1), "inner"))
        files = [
            df.inputFiles()[0]
            for df in (outside_df, inner_df, keep(materialize(inner_df, "result")))
        ]
    assert [exists(spark, file) for file in files] == [True, False, True]


def test_additional_labels_do_not_rescan_logs_or_roster(spark, odd_course):
    tables = CourseTables(spark, odd_course)

    def count_spark_jobs(*labels):
        spark.sparkContext.setJobGroup(str(labels), "bases by label")
        bases = build_bases_by_label(tables.roster(), tables.sparse_pairs(labels))
        assert len(bases) == len(labels)
        assert not any(
            odd_course in file for base in bases.values() for file in base.inputFiles()
        )
        return len(spark.sparkContext.statusTracker().getJobIdsForGroup(str(labels)))

    assert count_spark_jobs("base") == count_spark_jobs(
        "base", "optimista", "intensivo"
    )


def test_roster_is_shuffled_once_for_all_labels_then_unpersisted(
    spark, odd_course, as_if_huge, capsys
):
    tables = CourseTables(spark, odd_course)
    get_cached_rdds = spark.sparkContext._jsc.getPersistentRDDs
    initial_rdd_ids = set(get_cached_rdds())
    with temporary_steps():
        bases = build_bases_by_label(
            tables.roster(), tables.sparse_pairs(["base", "optimista"])
        )
        plan = get_query_plan(bases["base"], capsys)
    assert len(
        set(re.findall(r"\(\d+\) Scan parquet.*\n.*username", plan))
    ) == 1 and not nodes(plan, "Generate")
    assert set(get_cached_rdds()) == initial_rdd_ids


def test_cache_scoped_coalesces_partitions_by_data_size(spark):
    with temporary_steps():
        counts_df = cache_scoped(
            spark.range(1000).selectExpr("id % 100 AS key").groupBy("key").count()
        )
        assert counts_df.selectExpr("spark_partition_id()").distinct().count() == 1
    assert all(spark.conf.get(name, None) is None for name in ADAPTIVE_CACHE_CONF)


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    fake_spark = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(fake_spark)
    fake_spark.conf["spark.checkpoint.dir"] = "hdfs:///shared"
    assert get_shared_folder(fake_spark) == "hdfs:///shared"


def test_collect_at_most_raises_instead_of_truncating(spark):
    assert len(collect_at_most(spark.range(3), 3, "numbers")) == 3
    with pytest.raises(ValueError, match="at most 3 numbers"):
        collect_at_most(spark.range(4), 3, "numbers")


def test_sql_literal_escapes_special_characters(spark):
    texts = ["it's", "a\\", "\\'; --", "${spark.app.name}", "100%_\n🙂", ""]
    assert list(spark.range(1).selectExpr(*map(literal, texts)).first()) == texts
