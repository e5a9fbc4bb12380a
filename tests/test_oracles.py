"""Every job that has a SQL statement of its result returns the same rows."""

import pytest
from conftest import check_against_sql, odd_dir, sf_dir

from landbook.jobs import JOBS
from landbook.plans.oracles import available, sql_for


@pytest.mark.parametrize("folder", [sf_dir("sf0.001"), odd_dir()], ids=["sf0.001", "odd"])
@pytest.mark.parametrize("name", available())
def test_job_matches_sql(spark, name, folder):
    df = JOBS[name](spark, folder)
    check_against_sql(df, folder, sql_for(name))
