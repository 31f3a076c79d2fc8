"""Every deterministic job equals its reference SQL run in DuckDB, on the
regular data and on the copy with nulls, repeated rows and repeated keys."""

import pytest

from compare import diff
from pitwall import reference_sql
from pitwall.plans import jobs
from pitwall.sources import ingest

NAMES = sorted(reference_sql.all_queries())


def _job(name):
    if name == "ingest_session_files":
        return None
    return getattr(jobs, name)


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", NAMES)
def test_job_matches_reference_sql(spark, data_dir, scratch, name, dataset):
    root = f"{data_dir}/{dataset}"
    if name == "ingest_session_files":
        df = ingest.ingest_session_files(spark, root, f"{scratch}/store")
    else:
        df = _job(name)(spark, root)
    only_spark, only_sql = diff(df, root, reference_sql.job_sql(name))
    assert not only_spark and not only_sql, (only_spark[:3], only_sql[:3])
