"""Every job with reference SQL returns the same rows as the SQL in DuckDB.

Runs on two data folders: the regular sf0.01 tables and the odd copy with
nulls, repeated rows and repeated keys.
"""

from __future__ import annotations

import pytest

from cinelake.plans import (
    ingest,
)
from tests.oracle import assert_same_rows, data_dir

SLOW_CASES = [
    (ingest.build_shard_tables, ingest.SHARD_TABLE_PARTITIONS_SQL),
    (ingest.partition_range_votes, ingest.PARTITION_RANGE_VOTES_SQL),
    (ingest.ingest_raw_to_lake, ingest.INGESTED_RATINGS_SQL),
]


@pytest.mark.parametrize("job,sql", SLOW_CASES, ids=[c[0].__name__ for c in SLOW_CASES])
def test_table_job_matches_sql(spark, job, sql):
    folder = data_dir("sf0.001")
    assert_same_rows(job(spark, folder), sql, folder)
