"""Every job with an expected-result SQL file matches it on the sample tables."""

import pytest

from conftest import data_dir
from compare import assert_same_rows
from pitwall.plans import jobs
from pitwall.plans.expected import expected_sql

CASES = sorted(expected_sql().items())
FOLDERS = ["sf0.01", "odd"]


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_job_matches_sql(spark, folder, name, sql):
    root = str(data_dir() / folder)
    df = getattr(jobs, name)(spark, root)
    assert_same_rows(df, root, sql)
