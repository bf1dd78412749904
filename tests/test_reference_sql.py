"""Every job that has reference SQL returns the same rows as that SQL,
on the smallest scale and on the small tables with nulls, repeated rows and
repeated keys."""

import pytest

from crowdmood.plans import bias_jobs, feature_jobs, market_jobs, post_jobs, stream_jobs, takedown_jobs, tweet_jobs
from crowdmood.plans.reference_sql import reference_sql
from support import data_folder, diff_rows, duck_connect

JOBS = {}
for module in (post_jobs, tweet_jobs, market_jobs, bias_jobs, feature_jobs, stream_jobs, takedown_jobs):
    for name in dir(module):
        JOBS.setdefault(name, getattr(module, name))

SQL = reference_sql()
FOLDERS = ["sf0.001", "odd"]


def test_every_statement_names_a_job():
    assert set(SQL) <= set(JOBS)


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("name", sorted(SQL))
def test_job_matches_reference_sql(spark, name, folder):
    data_dir = data_folder(folder)
    want = duck_connect(data_dir).sql(SQL[name]).fetchall()
    got = JOBS[name](spark, data_dir).collect()
    assert diff_rows(got, want) == ""
