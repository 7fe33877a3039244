"""The jobs: one function per job, each taking ``(spark, tables_dir)``.

A job reads the named tables under ``tables_dir`` (or data Spark derives
from them), runs its plan and returns the result as a DataFrame.  Jobs that
also write output take ``out`` (a folder); without it they write to a fresh
run folder below the session's output root (see ``quarry.session``).
"""
