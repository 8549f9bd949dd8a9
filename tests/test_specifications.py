"""Compare each deterministic job's output with its reference SQL query."""

from tests.support import assert_same_rows, parametrize_jobs, run_reference_sql
from tidemark import specifications
from tidemark.cli import find_jobs

JOBS = [job for name, job in find_jobs().items() if name in specifications.names()]
MANY_PARTITIONS_CONF = {
    "spark.tidemark.blockRows": "40",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


@parametrize_jobs(JOBS, "odd_tables", "small_tables")
def test_job_matches_reference_sql(run):
    assert_same_rows(run.result, run_reference_sql(run.name, run.data_dir))
