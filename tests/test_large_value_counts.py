"""Tests for value counts with a bounded number of values per task."""

import pyarrow as pa
import pytest

from creditloom.operators import profiling
from creditloom.plans import profiling as queries
from tests.support import assert_same_rows


def test_values_per_task_stay_bounded_as_table_grows(spark, monkeypatch):
    monkeypatch.setattr(profiling, "COUNTING_TASK_BYTES", 8000, raising=False)
    for num_rows in (10_000, 40_000):
        counts_df = profiling.value_counts(spark.range(0, num_rows, 1, 2), ["id"])
        partition_sizes = (
            counts_df.selectExpr("spark_partition_id() AS task")
            .toPandas()
            .task.value_counts()
        )
        assert partition_sizes.sum() == num_rows and partition_sizes.max() < 1200


def test_count_by_chunk_consumes_batches_lazily():
    batches = iter([pa.record_batch([pa.array(["a", "", None, "a"])], names=["x"])] * 3)
    first_counts = next(profiling._count_by_chunk(1, batches))
    assert first_counts.to_pydict() == {
        "column_name": ["x", "x"],
        "value": ["a", ""],
        "row_count": [2, 1],
    }
    assert len(list(batches)) == 2


@pytest.mark.parametrize(
    "query",
    [queries.describe_categorical, queries.top_categories, queries.id_value_counts],
)
def test_chunked_counts_match_unchunked_counts(
    spark, awkward_dir, monkeypatch, configure, query
):
    expected_df = query(spark, awkward_dir)
    monkeypatch.setattr(profiling, "COUNTING_TASK_BYTES", 4000)
    monkeypatch.setattr(profiling, "COUNTING_CHUNK_BYTES", 10_000)
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", "37")
    assert_same_rows(query(spark, awkward_dir), expected_df, tolerance=0)


def test_describe_values_does_not_sort_counts(spark, capsys):
    counts_df = spark.range(100).selectExpr(
        "string(id % 2) AS column_name", "string(id) AS value", "id % 5 AS row_count"
    )
    summary_df = profiling.describe_values(counts_df, ["0", "1", "empty"])
    summary_df.explain()
    assert "Sort" not in capsys.readouterr().out
    expected = [
        ("0", 100, 50, "14", 4),
        ("1", 100, 50, "19", 4),
        ("empty", 0, 0, None, None),
    ]
    assert sorted(map(tuple, summary_df.collect())) == expected
