"""Test that tasks release memory in reused Python workers."""

from types import SimpleNamespace

import pyarrow as pa

from cohortwatch.llm.arrays import releasing_memory


def test_releases_pool_memory_after_task_buffers_are_freed(monkeypatch):
    allocated_at_release, buffer_size = [], 8 << 20
    pool = SimpleNamespace(
        release_unused=lambda: allocated_at_release.append(pa.total_allocated_bytes())
    )
    monkeypatch.setattr(pa, "default_memory_pool", lambda: pool)

    @releasing_memory
    def run_task(batches):
        buffer = pa.allocate_buffer(buffer_size)
        for batch in batches:
            yield batch, buffer.size

    allocated_before = pa.total_allocated_bytes()
    assert list(run_task("ab")) == [("a", buffer_size), ("b", buffer_size)]
    assert (
        len(allocated_at_release) == 1 and allocated_at_release[0] <= allocated_before
    )
