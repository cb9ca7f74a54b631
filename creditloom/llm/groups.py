"""Apply a function to many small groups without the overhead of one Arrow stream per group."""

from collections.abc import Callable, Iterable, Iterator, Mapping
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from creditloom.llm.arrays import run_offsets
from creditloom.llm.workers import ship_package
from creditloom.scale import get_shuffle_partitions

_OUTPUT_BYTES = 4 * 2**20
_OUTPUT_GROUPS = 1000


def _iter_groups(
    batches: Iterable[pa.RecordBatch], key: str
) -> Iterator[pa.RecordBatch]:
    def split_by_key(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        offsets = run_offsets(batch[key].to_numpy()).tolist()
        return (batch[start:end] for start, end in zip(offsets, offsets[1:]))

    slices = (batch_slice for batch in batches for batch_slice in split_by_key(batch))
    return (
        pa.concat_batches(list(group))
        for _, group in groupby(slices, lambda batch_slice: batch_slice[key][0].as_py())
    )


def map_groups(
    rows: DataFrame,
    key: str,
    func: Callable[[pa.RecordBatch], Mapping],
    schema: str,
    num_keys: int | None = None,
) -> DataFrame:
    """Group ``rows`` by the integer ``key`` and apply ``func``, which returns each group's output columns.

    The caller must bound the group size. If the keys lie in ``range(num_keys)``, pass ``num_keys`` to give
    each key its own partition.
    """
    ship_package(rows.sparkSession)
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        results, buffered_bytes = [], 0
        for group in _iter_groups(batches, key):
            results.append(pa.RecordBatch.from_pydict(func(group), arrow_schema))
            buffered_bytes += results[-1].nbytes
            if buffered_bytes >= _OUTPUT_BYTES or len(results) >= _OUTPUT_GROUPS:
                yield pa.concat_batches(results)
                results, buffered_bytes = [], 0
        if results:
            yield pa.concat_batches(results)

    if num_keys:
        partitioned = rows.repartitionById(num_keys, rows[key].cast("int"))
    else:
        partitioned = rows.repartition(get_shuffle_partitions(rows.sparkSession), key)
    return partitioned.sortWithinPartitions(key).mapInArrow(process_partition, schema)
