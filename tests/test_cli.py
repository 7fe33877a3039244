"""The command line runs a named job and writes its rows."""

import pytest

from quarry.__main__ import main, resolve
from quarry.plans import access_log
from tests import brute
from tests.compare import assert_same_rows
from tests.conftest import tables


def test_runs_a_job_and_writes_its_rows(spark, scratch_dir):
    d = tables("sf0.001")
    assert main(["plans.access_log.requests_per_client", d, "--result", f"{scratch_dir}/result"]) == 0
    assert_same_rows(spark.read.parquet(f"{scratch_dir}/result").collect(), brute.requests_per_client(d))


def test_passes_output_folders_to_jobs_that_take_them(spark, scratch_dir):
    d = tables("sf0.001")
    main(["plans.words.word_count", d, "--out", f"{scratch_dir}/wc", "--result", f"{scratch_dir}/rows"])
    assert spark.read.option("lineSep", "\n").text(f"{scratch_dir}/wc/counts").count() == len(brute.word_counts(d))


def test_names_are_checked():
    assert resolve("plans.access_log.hourly_hits") is access_log.hourly_hits
    with pytest.raises(SystemExit):
        resolve("hourly_hits")
    with pytest.raises(SystemExit):
        resolve("plans.access_log.no_such_job")
