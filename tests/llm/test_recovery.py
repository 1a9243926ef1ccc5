"""Test that multi-stage operators return the same rows when shuffle output is lost during execution."""

from concurrent.futures import ThreadPoolExecutor, wait

import pytest

from cohortwatch.llm import jobs
from cohortwatch.llm.conversations import repair_conversations, hash_transcripts
from tests.llm.corpora import records
from tests.support import get_data_dir

N_FAILURES = 8
JOBS = [
    jobs.language_model_scores,
    jobs.near_duplicate_groups,
    jobs.source_mix,
    jobs.importance_sample,
]


def repaired_transcripts(spark, data_dir):
    repaired = repair_conversations(jobs.read_table(spark, data_dir, "conversations"))
    return hash_transcripts(repaired.turns).withColumnRenamed("conv_id", "doc_id")


@pytest.mark.parametrize("job", [*JOBS, repaired_transcripts])
def test_results_are_unchanged_after_shuffle_output_loss(spark, job):
    def run_job():
        return records(job(spark, get_data_dir("sf0.001")))

    expected = run_job()
    spark_env = spark.sparkContext._jsc.sc().env()
    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(run_job)
        for _ in range(N_FAILURES):
            wait([future], timeout=0.4)
            spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    assert future.result() == expected
