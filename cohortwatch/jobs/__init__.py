"""Built-in jobs that run on a course directory of Parquet tables with the standard course settings.

Every job takes `(spark, data_dir)` and returns a DataFrame. Jobs that also persist data write to a
subdirectory of `out_dir`, which defaults to a new directory under `spark.checkpoint.dir`. When rerun
with the same `out_dir`, a job overwrites its output or resumes from it.

Each module has a `<module>_sql` counterpart with equivalent DuckDB queries, used as the reference in tests.
"""
