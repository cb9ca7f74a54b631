"""Multi-hop block shuffle that avoids creating a block for every sender-receiver pair.

Each sender emits a bounded number of blocks. If there are more receivers than that, each block covers a span of
consecutive receivers and is sent to one of that span's relays. A relay merges its input and repartitions it into
narrower spans. This keeps blocks large and the block count per hop linear in the number of senders and receivers.
"""

import math
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame

from creditloom.llm.blocks import BLOCK_SCHEMA, Block, RecordCodec, blocks_to_columns
from creditloom.llm.groups import map_groups

FAN_OUT = 256


def exchange(
    blocks: DataFrame,
    func: Callable[[int, pa.RecordBatch], Iterator[Block]],
    num_shards: int,
) -> DataFrame:
    """Shuffle ``blocks`` by receiver, apply ``func`` to each receiver's batch and return the resulting blocks."""

    def process_group(rows: pa.RecordBatch) -> dict:
        return blocks_to_columns(func(rows["receiver"][0].as_py(), rows))

    return map_groups(blocks, "receiver", process_group, BLOCK_SCHEMA, num_shards)


def _forward_blocks(
    codecs: Sequence[RecordCodec], span: int, relay_id: int, rows: pa.RecordBatch
) -> Iterator[Block]:
    for codec in codecs:
        yield from codec.forward(rows, relay_id, span)
    codec_names = {codec.name for codec in codecs}
    yield from (
        Block(**row) for row in rows.to_pylist() if row["kind"] not in codec_names
    )


@dataclass(frozen=True)
class Route:
    """Routing plan for receiver IDs in ``range(receivers)`` that limits each sender to roughly ``fan_out`` blocks."""

    receivers: int
    fan_out: int = FAN_OUT

    def __post_init__(self):
        if self.fan_out < 2:
            raise ValueError("fan_out must be at least 2.")

    @property
    def spans(self) -> list[int]:
        """Number of receivers per block on each hop. Senders partition by the first span; the last is always 1."""
        spans = [max(math.ceil(self.receivers / self.fan_out), 1)]
        while spans[-1] > 1:
            spans.append(math.ceil(spans[-1] / self.fan_out))
        return spans

    def relay(self, blocks: DataFrame, *codecs: RecordCodec) -> DataFrame:
        """Forward partitioned blocks matching ``codecs`` over all hops but the last. Others pass through unchanged."""
        for span in self.spans[1:]:
            blocks = exchange(
                blocks, partial(_forward_blocks, codecs, span), self.receivers
            )
        return blocks
