"""Each job with a reference statement returns exactly that statement's rows."""

import os

import pytest

from compare import duck, rows_of_duck, rows_of_spark
from earshot.plans import catalog, listening, staged, scheduler
from earshot.plans.sql import available, reference_sql

# Functions that the modules define themselves, not operators that they import.
JOBS = {name: job for module in (catalog, staged, listening, scheduler) for name, job in vars(module).items()
        if getattr(job, "__module__", None) == module.__name__}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", available())
def test_job_matches_reference(spark, data_root, folder, name):
    root = os.path.join(data_root, folder)
    got = rows_of_spark(JOBS[name](spark, root))
    want = rows_of_duck(duck(root), reference_sql(name))
    assert got == want
