import duckdb
import pyarrow as pa
import pytest

from creditloom.llm import queries, queries_sql
from creditloom.sources.tables import table_path
from tests.support import assert_same_rows

CASES = [
    (queries.archive_round_trip, queries_sql.ARCHIVED_PAGES),
    (queries.near_duplicates, queries_sql.NEAR_DUPLICATE_GROUPS),
    (queries.benchmark_overlap, queries_sql.BENCHMARK_OVERLAP),
    (queries.importance_sample, queries_sql.IMPORTANCE_SAMPLE),
]


def run_corpus_sql(sql, data_dir):
    with duckdb.connect() as connection:
        for name in ("documents", "benchmark", "pages"):
            connection.execute(
                f"CREATE VIEW {name} AS FROM read_parquet('{table_path(data_dir, name)}')"
            )
        return pa.table(connection.sql(sql))


@pytest.mark.parametrize(
    ("query", "sql"), CASES, ids=[query.__name__ for query, _ in CASES]
)
def test_query_matches_reference_sql(spark, data_dir, query, sql):
    assert_same_rows(query(spark, data_dir), run_corpus_sql(sql, data_dir))
