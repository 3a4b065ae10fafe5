"""Keyed merge-on-read tables that support upserts without a full rewrite."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinefold.operators.joins import filter_by_membership
from cinefold.sources.targets import LoadAudit, require_absent
from cinefold.sources.warehouse import Route, HashPartitionSpec, StoredLoad, Warehouse

# Updates of up to this many rows are joined by key, which avoids shuffling unaffected rows.
SMALL_UPDATE_THRESHOLD = 200_000
MAX_PENDING_MERGES = 512


def _count_loaded_rows(loads: Sequence[StoredLoad]) -> int:
    return sum(load.audit.rows_loaded for load in loads)


@dataclass(frozen=True)
class MergedTable:
    """A merge-on-read warehouse table in which ``combine`` merges rows with the same ``keys``.

    Each merge writes only its own combined rows as a delta, and reads combine them with earlier rows.
    ``combine`` must be independent of input batching and order, as with keeping the latest record or
    summing. Every ``compact_after`` merges, the table is compacted if the deltas have reached half the
    size of the base, which keeps write amplification constant per updated row.
    """

    warehouse: Warehouse
    name: str
    keys: Sequence[str]
    combine: Callable[[DataFrame], DataFrame]
    compact_after: int = 16

    def create(self, df: DataFrame, n_parts: int | None = None) -> LoadAudit:
        """Create the table from its initial rows, which must already be combined.

        With ``n_parts``, all loads are hash-partitioned by key, so ``lookup`` can prune partitions.
        """
        require_absent(self.warehouse, self.name)
        return self._store(
            df,
            "replace",
            None,
            HashPartitionSpec(self.keys, n_parts) if n_parts else None,
        )

    def _split(self) -> HashPartitionSpec | None:
        loads = self.warehouse.history(self.name)
        return loads[-1].split if loads else None

    def _store(
        self,
        df: DataFrame,
        mode: str,
        label: str | None,
        partition_spec: HashPartitionSpec | None,
    ) -> LoadAudit:
        route = Route(self.name, F.lit(True), df.columns)
        return self.warehouse.write(df, [route], mode, label, split=partition_spec)[
            self.name
        ]

    def merge(self, df: DataFrame, label: str | None = None) -> LoadAudit:
        """Merge a batch into the table, skipping it if this ``label`` has already been committed."""
        audit = self._store(self.combine(df), "merge", label, self._split())
        if self._needs_compaction():
            self.compact()
        return audit

    def _needs_compaction(self) -> bool:
        base_load, *delta_loads = self.warehouse.current(self.name)
        if not delta_loads or len(delta_loads) % self.compact_after:
            return False
        return len(delta_loads) >= MAX_PENDING_MERGES or 2 * _count_loaded_rows(
            delta_loads
        ) >= _count_loaded_rows([base_load])

    def compact(self) -> LoadAudit:
        """Rewrite the table's current rows as a single base load."""
        return self._store(self.read(), "replace", None, self._split())

    def read(self) -> DataFrame:
        """Return the current table with all deltas applied."""
        base_load, *delta_loads = self.warehouse.current(self.name)
        base_df = self.warehouse.read_loads([base_load])
        n_delta_rows = _count_loaded_rows(delta_loads)
        if not n_delta_rows:
            return base_df
        delta_df = self.warehouse.read_loads(delta_loads)
        if n_delta_rows > min(
            SMALL_UPDATE_THRESHOLD, _count_loaded_rows([base_load]) // 20
        ):
            return self.combine(base_df.unionByName(delta_df))
        affected_df = filter_by_membership(base_df, delta_df, self.keys).unionByName(
            delta_df
        )
        unaffected_df = filter_by_membership(base_df, delta_df, self.keys, invert=True)
        return unaffected_df.unionByName(self.combine(affected_df))

    def batch(self, label: str) -> DataFrame:
        """Return the combined rows written by the merge with this ``label``."""
        return self.warehouse.read_loads([self.warehouse.find(self.name, label)])

    def versions(self, partitions: Sequence[int] | None = None) -> DataFrame:
        """Return the stored rows of all batches without combining them."""
        return self.warehouse.read_loads(self.warehouse.current(self.name), partitions)

    def lookup(self, keys_df: DataFrame) -> DataFrame:
        """Return the current rows for the keys in ``keys_df``, pruning partitions if the table has any."""
        partition_spec = self._split()
        partitions = (
            [
                row[0]
                for row in keys_df.select(partition_spec.part()).distinct().collect()
            ]
            if partition_spec
            else None
        )
        return self.combine(
            filter_by_membership(self.versions(partitions), keys_df, self.keys)
        )
