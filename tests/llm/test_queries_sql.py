"""Check the exact corpus jobs against their reference SQL on the sample documents."""

import duckdb
import pytest

from hearthline.llm import queries, queries_sql
from tests.support import assert_same_rows, collect_rows

SQL_BY_QUERY = {
    queries.document_licenses: queries_sql.DOCUMENT_LICENSES,
    queries.near_duplicate_components: queries_sql.NEAR_DUPLICATE_COMPONENTS,
}


@pytest.mark.parametrize("job", SQL_BY_QUERY)
def test_job_matches_reference_sql(spark, sample_dir, job):
    with duckdb.connect() as connection:
        connection.read_parquet(f"{sample_dir}/documents.parquet").create_view(
            "documents"
        )
        expected = connection.sql(SQL_BY_QUERY[job]).to_arrow_table().to_pylist()
    assert_same_rows(collect_rows(job(spark, sample_dir)), expected)
