"""Shuffle numeric records in compressed blocks, one block per row.

A corpus has several n-gram records per word. Stored as individual rows, they would be many times
larger than the text; packed into blocks, they are smaller.
"""

import io
from collections.abc import Iterable, Iterator, Sequence
from itertools import accumulate, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard

from creditloom.llm.arrays import lengths_to_offsets, concat_ranges, run_offsets

BLOCK_SCHEMA = "receiver bigint, sender bigint, kind string, content binary, figures array<double>, legs binary"
_BLOCK_ARROW_SCHEMA = pa.schema(
    {
        "receiver": pa.int64(),
        "sender": pa.int64(),
        "kind": pa.string(),
        "content": pa.binary(),
        "figures": pa.list_(pa.float64()),
        "legs": pa.binary(),
    }
)

# Parquet options for large, already compressed rows. They keep read batches small.
BLOCK_WRITE_OPTIONS = {
    "compression": "none",
    "parquet.block.size": str(16 * 2**20),
    "parquet.enable.dictionary": "false",
    "parquet.page.size.row.check.min": "1",
}

# Column arrays keyed by name. The last axis of each array indexes the records.
Records = dict[str, np.ndarray]


class Block(NamedTuple):
    """One shuffle row: packed records in ``content``, or partial aggregates in ``figures`` to sum over all senders.

    Blocks from ``deal`` may be routed through relays. ``legs`` holds the sender and receiver of each record segment.
    """

    receiver: int
    sender: int
    kind: str
    content: bytes | None = None
    figures: Sequence[float] | None = None
    legs: bytes | None = None


def blocks_to_columns(blocks: Iterable[Block]) -> dict[str, pa.Array]:
    """Convert blocks to Arrow columns matching ``BLOCK_SCHEMA``."""
    blocks = list(blocks)
    return {
        field.name: pa.array([block[i] for block in blocks], field.type)
        for i, field in enumerate(_BLOCK_ARROW_SCHEMA)
    }


def _shard_range_size(num_shards: int) -> int:
    return 2**63 // num_shards + 1


def get_shard_ids(keys: np.ndarray, num_shards: int) -> np.ndarray:
    """Range-partition 64-bit fingerprints into shard ids, so sorted fingerprints are already grouped by shard."""
    return ((keys >> np.uint64(1)) // np.uint64(_shard_range_size(num_shards))).astype(
        np.min_scalar_type(num_shards)
    )


def get_shard_local_keys(
    keys: np.ndarray, num_shards: int, num_bits: int
) -> np.ndarray:
    """Return the leading ``num_bits`` bits of each fingerprint's offset within its shard's key range."""
    offsets = (keys >> np.uint64(1)) - get_shard_ids(keys, num_shards) * np.uint64(
        _shard_range_size(num_shards)
    )
    return offsets.view(np.int64) >> max(
        _shard_range_size(num_shards).bit_length() - num_bits, 0
    )


def take(records: Records, indices: np.ndarray | slice) -> Records:
    """Select records by index array or slice."""
    if isinstance(indices, slice):
        return {name: column[..., indices] for name, column in records.items()}
    return {name: column.take(indices, axis=-1) for name, column in records.items()}


class RecordCodec:
    """Codec for records with 64-bit ``fingerprints``, integer ``numbers``, and ``vectors`` of ``width`` integers.

    Integers are split into byte planes, and each block stores only the planes it needs.
    """

    def __init__(
        self,
        name: str,
        fingerprints: str = "",
        numbers: str = "",
        vectors: str = "",
        width: int = 0,
    ):
        self.name = name
        self._fingerprints = fingerprints.split()
        self._shapes = dict.fromkeys(numbers.split(), ()) | dict.fromkeys(
            vectors.split(), (width,)
        )

    def zeros(self, num_rows: int) -> Records:
        fingerprints = {
            name: np.zeros(num_rows, np.uint64) for name in self._fingerprints
        }
        return fingerprints | {
            name: np.zeros((*shape, num_rows), np.int64)
            for name, shape in self._shapes.items()
        }

    def _integers(self, records: Records) -> list[np.ndarray]:
        return [row for name in self._shapes for row in np.atleast_2d(records[name])]

    def pack(self, records: Records) -> bytes:
        """Serialize the record count, then one zstd frame: each integer column's base and plane count, and the data."""
        header, buffers = [], [
            np.ascontiguousarray(records[name]) for name in self._fingerprints
        ]
        for column in self._integers(records):
            base = column.min(initial=0)
            num_planes = (int(column.max(initial=0) - base).bit_length() + 7) // 8
            rebased_bytes = np.ascontiguousarray(
                column - base if base else column, "<i8"
            ).view(np.uint8)
            header += base, num_planes
            buffers += (rebased_bytes[plane::8].copy() for plane in range(num_planes))
        buffers.insert(0, np.array(header, "<i8"))
        stream = zstandard.ZstdCompressor(level=1).compressobj(
            sum(buffer.nbytes for buffer in buffers)
        )
        frame = [
            stream.compress(buffer) + stream.flush(zstandard.COMPRESSOBJ_FLUSH_BLOCK)
            for buffer in buffers
        ]
        num_rows = records[[*self._fingerprints, *self._shapes][0]].shape[-1]
        return b"".join([num_rows.to_bytes(8, "little"), *frame, stream.flush()])

    def unpack(self, *payloads: bytes) -> Records:
        """Deserialize block payloads and concatenate their records in order."""
        offsets = list(
            accumulate(
                (int.from_bytes(payload[:8], "little") for payload in payloads),
                initial=0,
            )
        )
        records = self.zeros(offsets[-1])
        for payload, start, end in zip(payloads, offsets, offsets[1:]):
            chunk = take(records, slice(start, end))
            stream = io.BytesIO(zstandard.decompress(memoryview(payload)[8:]))
            int_columns = self._integers(chunk)
            header = (
                np.frombuffer(stream.read(16 * len(int_columns)), "<i8")
                .reshape(-1, 2)
                .tolist()
            )
            for name in self._fingerprints:
                stream.readinto(chunk[name])
            for column, (base, num_planes) in zip(int_columns, header):
                for plane in range(num_planes):
                    column.view(np.uint8)[plane::8] = np.frombuffer(
                        stream.read(end - start), np.uint8
                    )
                if base:
                    column += base
        return records

    def block(self, receiver: int, sender: int, records: Records) -> Block:
        return Block(receiver, sender, self.name, self.pack(records))

    def _bundles(
        self, segments: Records, records: Records, sender: int, span: int
    ) -> Iterator[Block]:
        """Yield one block per ``span`` receivers in the sorted ``segments``, addressed to this sender's relay for them."""
        offsets = lengths_to_offsets(segments["size"]).tolist()
        group_ids = segments["receiver"] // span
        for start, end in pairwise(run_offsets(group_ids).tolist()):
            group_records = take(records, slice(offsets[start], offsets[end]))
            block = self.block(
                int(group_ids[start]) * span + sender % span, sender, group_records
            )
            yield block._replace(
                legs=_RELAY_SEGMENTS.pack(take(segments, slice(start, end)))
            )

    def deal(
        self, receivers: np.ndarray, sender: int, records: Records, span: int
    ) -> Iterator[Block]:
        """Scatter records to ``receivers``, which must be ascending (see ``Route``). Replies keep the same order."""
        offsets = run_offsets(receivers)
        receiver_ids = receivers[offsets[:-1]].astype(np.int64)
        segments = {
            "receiver": receiver_ids,
            "sender": np.full_like(receiver_ids, sender),
            "size": np.diff(offsets),
        }
        return self._bundles(segments, records, sender, span)

    def _sorted_legs(self, batch: pa.RecordBatch) -> tuple[Records, Records]:
        """Return the segments and records of the routed blocks in ``batch``, sorted by receiver, then original sender."""
        blocks = self.unopened(batch)
        segments = _RELAY_SEGMENTS.unpack(*(block.legs for block in blocks))
        records = self.unpack(*(block.content for block in blocks))
        order = np.lexsort((segments["sender"], segments["receiver"]))
        if (np.diff(order) > 0).all():
            return segments, records
        return take(segments, order), take(
            records,
            concat_ranges(
                lengths_to_offsets(segments["size"])[order], segments["size"][order]
            ),
        )

    def forward(self, batch: pa.RecordBatch, relay: int, span: int) -> Iterator[Block]:
        """Merge the blocks received by ``relay`` and redistribute their records over a narrower ``span``."""
        return self._bundles(*self._sorted_legs(batch), relay, span)

    def receive(self, batch: pa.RecordBatch) -> tuple[np.ndarray, Records]:
        """Return the original sender ids and the records routed to one receiver, sorted by sender."""
        segments, records = self._sorted_legs(batch)
        return np.repeat(segments["sender"].astype(np.int32), segments["size"]), records

    def unopened(self, batch: pa.RecordBatch) -> list[Block]:
        """Return this codec's blocks from one receiver's ``batch``, still packed and sorted by sender."""
        matching_rows = batch.select(list(Block._fields)).filter(
            pc.equal(batch["kind"], self.name)
        )
        return sorted(
            (Block(**row) for row in matching_rows.to_pylist()),
            key=lambda block: block.sender,
        )

    def gather(self, batch: pa.RecordBatch) -> Records:
        """Unpack this codec's blocks in ``batch`` and concatenate their records in sender order."""
        return self.unpack(*(block.content for block in self.unopened(batch)))


_RELAY_SEGMENTS = RecordCodec("legs", numbers="receiver sender size")
