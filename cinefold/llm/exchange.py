"""Shuffle the n-grams of a corpus to shards of bounded size.

With one row per n-gram, per-row overhead dominates shuffle time and disk usage. Each task therefore
packs the entries from a block of text into a single row of raw arrays per shard. If there are so
many shards that these rows would be nearly empty, the shuffle runs in two stages: entries are sent
to a shard group first, then repacked by shard.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator, Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from cinefold.llm.arrays import find_runs, hash_to_range
from cinefold.llm.words import slices

BLOCK_BYTES = 4 << 20
BUFFER_ENTRIES = 1 << 22
MAX_FAN_OUT = 1 << 14

Entries = tuple[np.ndarray, ...]


def pack_shards(shards: np.ndarray, **arrays: np.ndarray) -> pa.RecordBatch:
    """Build one row per shard: ``shard`` and its slice of each array as bytes. ``shards`` must be sorted."""
    starts, _ = find_runs(shards)
    offsets = np.append(starts, len(shards))
    columns = {"shard": pa.array(shards[starts], pa.int64())}
    for name, values in arrays.items():
        buffers = [
            None,
            pa.py_buffer((offsets * values.itemsize).astype(np.int32)),
            pa.py_buffer(values),
        ]
        columns[name] = pa.Array.from_buffers(pa.binary(), len(starts), buffers)
    return pa.record_batch(columns)


def unpack_column(column: pa.Array | pa.ChunkedArray, dtype: type) -> np.ndarray:
    """Concatenate the packed arrays of all rows into one NumPy array."""
    return np.frombuffer(b"".join(column.to_pylist()), dtype)


@dataclass(frozen=True)
class Exchange:
    """Shuffles and aggregates entries, stored as parallel arrays with the dtypes in ``fields``.

    ``route`` returns the partitioning hash of each entry. ``combine`` merges duplicate entries and must
    give the same result for any batching; it also runs as a partial aggregation so that duplicates
    do not accumulate.
    """

    fields: Mapping[str, type]
    n_shards: int
    route: Callable[..., np.ndarray]
    combine: Callable[..., Entries]

    def reduce(
        self,
        texts: DataFrame,
        map_fn: Callable[[list[bytes]], Entries],
        finalize_fn: Callable[..., pa.RecordBatch],
        schema: str,
    ) -> DataFrame:
        """Apply ``map_fn`` to ``text``, shuffle, and emit ``finalize_fn(shard, *entries)`` for each shard."""
        group_size = math.ceil(self.n_shards / MAX_FAN_OUT)

        def map_partition(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for block in slices(batch["text"], BLOCK_BYTES, len(batch)):
                    yield self._pack(map_fn(block), group_size)

        def repack_by_shard(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for entries in self._buffers(batches):
                yield self._pack(entries, 1)

        def reduce_shard(
            key: tuple[pa.Scalar], batches: Iterator[pa.RecordBatch]
        ) -> Iterator[pa.RecordBatch]:
            buffers = self._buffers(batches)
            entries = next(buffers)
            for buffer in buffers:
                entries = self._combined([entries, buffer])
            yield finalize_fn(key[0].as_py(), *entries)

        packed_schema = ", ".join(
            ["shard long", *(f"{name} binary" for name in self.fields)]
        )
        packed_df = texts.mapInArrow(map_partition, packed_schema)
        if group_size > 1:
            packed_df = packed_df.groupBy("shard").applyInArrow(
                repack_by_shard, packed_schema
            )
        return packed_df.groupBy("shard").applyInArrow(reduce_shard, schema)

    def _pack(self, entries: Entries, group_size: int) -> pa.RecordBatch:
        targets = hash_to_range(self.route(*entries), self.n_shards) // group_size
        # Downcast first: NumPy's stable sort uses radix sort for small integer types.
        order = np.argsort(
            targets.astype(np.min_scalar_type(targets.max(initial=0))), kind="stable"
        )
        arrays = {
            name: np.asarray(arr[order], self.fields[name])
            for name, arr in zip(self.fields, entries)
        }
        return pack_shards(targets[order], **arrays)

    def _buffers(self, batches: Iterable[pa.RecordBatch]) -> Iterator[Entries]:
        chunks, n_entries = [], 0
        for batch in batches:
            if n_entries > BUFFER_ENTRIES:
                yield self._combined(chunks)
                chunks, n_entries = [], 0
            chunks.append(
                [
                    unpack_column(batch[name], dtype)
                    for name, dtype in self.fields.items()
                ]
            )
            n_entries += len(chunks[-1][0])
        yield self._combined(chunks)

    def _combined(self, chunks: list[Entries]) -> Entries:
        return self.combine(*map(np.concatenate, zip(*chunks)))
