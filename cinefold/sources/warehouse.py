"""Parquet tables with atomic, idempotent loads.

Each load is written to a staging directory and then renamed into its table::

    <root>/ratings/000000.append.<label>/rows/*.parquet
    <root>/ratings/000000.append.<label>/audit.json
    <root>/ratings/000001.append.<label>.<commit>/...
    <root>/_commits/<commit>

A table consists of its latest ``replace`` load and all later loads, except those superseded by a
``rewrite``. Loads in the same transaction share a commit ID and become visible only once its marker
directory exists. Failed loads are therefore never visible, and a load whose label is already in the
table is skipped. Published files are never modified or deleted. The file system must support atomic
directory renames, and each table must have only one writer at a time.
"""

from __future__ import annotations

import json
import re
import time
import uuid
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import asdict, dataclass, fields
from functools import cached_property
from typing import Any, NamedTuple
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cinefold.functions.names import column
from cinefold.scratch import scratch_location
from cinefold.sources.buckets import BucketSpec
from cinefold.sources.filesystem import Location
from cinefold.sources.targets import AUDIT_SCHEMA, LoadAudit, DeleteFilter

BATCH_BYTES_PER_CORE = 32 << 20

_LOAD_FOLDER = re.compile(
    r"(?P<number>\d+)\.(?P<mode>append|merge|replace|rewrite)\.(?P<label>[\w-]+)"
    r"(?:\.(?P<commit>[0-9a-f]{32}))?"
)


class Route(NamedTuple):
    """Routing rule that writes ``columns`` of the rows matching ``condition`` to ``table``."""

    table: str
    condition: Column
    columns: Sequence[str]


class HashPartitionSpec(NamedTuple):
    """Hash partitioning of each load by ``keys`` into ``n_parts`` directories."""

    keys: Sequence[str]
    n_parts: int

    def part(self) -> Column:
        return F.pmod(F.xxhash64(*self.keys), self.n_parts)


@dataclass(frozen=True)
class StoredLoad:
    """A single published load of a table."""

    folder: Location
    number: int
    mode: str
    label: str

    @cached_property
    def _record(self) -> dict[str, Any]:
        return json.loads((self.folder / "audit.json").read_text())

    @property
    def audit(self) -> LoadAudit:
        return LoadAudit(
            **{field.name: self._record[field.name] for field in fields(LoadAudit)}
        )

    @property
    def schema(self) -> StructType:
        return StructType.fromJson(self._record["schema"])

    @property
    def split(self) -> HashPartitionSpec | None:
        return (
            HashPartitionSpec(*self._record["split"])
            if self._record.get("split")
            else None
        )

    @property
    def buckets(self) -> BucketSpec | None:
        return (
            BucketSpec(*self._record["buckets"])
            if self._record.get("buckets")
            else None
        )

    @property
    def retires(self) -> list[int]:
        """Sequence numbers of the earlier loads whose remaining rows were rewritten into this one."""
        return self._record["retires"] if self.mode == "rewrite" else []

    @property
    def path(self) -> str:
        """Path to the plain Parquet directory containing this load's data."""
        return (self.folder / "rows").path


class Warehouse:
    """A directory of Parquet tables."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark = spark
        self.root = Location(spark, root)
        self._pinned_commits: set[str] | None = None
        self._is_draft = False

    @classmethod
    def temporary(cls, spark: SparkSession) -> Warehouse:
        """Create an empty warehouse on shared scratch storage for the lifetime of the application."""
        return cls(spark, scratch_location(spark, "warehouse").path)

    @property
    def batch_bytes(self) -> int:
        """Target raw input size per commit, in bytes, chosen to keep all cores busy."""
        return BATCH_BYTES_PER_CORE * self.spark.sparkContext.defaultParallelism

    def tables(self) -> list[str]:
        return [
            name
            for name in self.root.names()
            if not name.startswith("_") and self.exists(name)
        ]

    def history(self, name: str) -> list[StoredLoad]:
        """Return all committed loads of a table, oldest first."""
        table_dir = self.root / name
        commit_ids = {None, *self._commits()}
        matches = [
            m
            for m in map(_LOAD_FOLDER.fullmatch, table_dir.names())
            if m and m["commit"] in commit_ids
        ]
        loads = [
            StoredLoad(table_dir / m[0], int(m["number"]), m["mode"], m["label"])
            for m in matches
        ]
        return sorted(loads, key=lambda load: load.number)

    def current(self, name: str) -> list[StoredLoad]:
        """Return the table's active loads, excluding those that have been superseded."""
        loads = self.history(name)
        if not loads:
            raise FileNotFoundError(f"There is no table {name} in {self.root.path}.")
        loads = loads[
            max(
                (i for i, load in enumerate(loads) if load.mode == "replace"), default=0
            ) :
        ]
        retired = {number for load in loads for number in load.retires}
        return [load for load in loads if load.number not in retired]

    def superseded(self, name: str) -> list[str]:
        """Return the Parquet directories of superseded loads, for cleanup by a retention job."""
        active_numbers = {load.number for load in self.current(name)}
        return [
            load.path
            for load in self.history(name)
            if load.number not in active_numbers
        ]

    def find(self, name: str, label: str) -> StoredLoad | None:
        """Return the table's published load with this label, or ``None``."""
        return next((load for load in self.history(name) if load.label == label), None)

    def exists(self, name: str) -> bool:
        return bool(self.history(name))

    def read(self, name: str) -> DataFrame:
        """Read the table's current snapshot. Later loads do not affect the returned DataFrame."""
        loads = self.current(name)
        if any(load.mode == "merge" for load in loads):
            raise ValueError(
                f"Table {name} holds merges that only its MergedTable can settle."
            )
        return self.read_loads(loads)

    def read_together(self, *names: str) -> list[DataFrame]:
        """Read several tables consistently: a concurrent commit is visible in all of them or in none."""
        view = Warehouse(self.spark, self.root.path)
        view._pinned_commits = self._commits()
        return list(map(view.read, names))

    def read_loads(
        self, loads: Sequence[StoredLoad], partition_ids: Sequence[int] | None = None
    ) -> DataFrame:
        """Read the given loads of one table, optionally limited to the hash partitions in ``partition_ids``.

        Uses the schema of the last load, which includes all columns added to the table up to that point.
        """
        if buckets := loads[-1].buckets:
            table_uri, _, _ = unquote(loads[-1].folder.uri()).rpartition("/")
            dir_names = ",".join(load.folder.path.rpartition("/")[2] for load in loads)
            return buckets.read(
                self.spark, f"{table_uri}/{{{dir_names}}}/rows", loads[-1].schema
            )
        reader = self.spark.read.schema(loads[-1].schema).options(
            recursiveFileLookup=True
        )
        df = reader.parquet(*(load.path for load in loads))
        if partition_ids is None:
            return df
        return df.filter(
            F.col("_metadata.file_path").rlike(
                f"/_part=({'|'.join(map(str, partition_ids))})/"
            )
        )

    def audit(self) -> DataFrame:
        """Return the audit rows for all tables."""
        files = [
            (load.folder / "audit.json").path
            for name in self.tables()
            for load in self.history(name)
        ]
        return self.spark.read.schema(AUDIT_SCHEMA).json(files)

    def append(
        self,
        name: str,
        df: DataFrame,
        label: str | None = None,
        *,
        evolve: bool = False,
    ) -> LoadAudit:
        """Append rows, creating the table if it does not exist. ``evolve`` enables schema evolution."""
        if evolve and self.exists(name):
            df = _align_to_schema(df, self.history(name)[-1].schema)
        return self.write(
            df, [Route(name, F.lit(True), df.columns)], "append", label, evolve=evolve
        )[name]

    def replace(
        self,
        name: str,
        df: DataFrame,
        label: str | None = None,
        *,
        buckets: BucketSpec | None = None,
    ) -> LoadAudit:
        """Overwrite the table with ``df``. Readers see the old rows until the write succeeds.

        If ``buckets`` is given, the bucketing applies to this load and to all later appends.
        """
        return self.write(
            df,
            [Route(name, F.lit(True), df.columns)],
            "replace",
            label,
            buckets=buckets,
        )[name]

    @contextmanager
    def draft(self) -> Iterator[Warehouse]:
        """Yield an empty warehouse for staging tables before ``commit``. It is deleted on exit."""
        draft = Warehouse(self.spark, (self.root / "_staging" / uuid.uuid4().hex).path)
        draft._is_draft = True
        try:
            yield draft
        finally:
            draft.root.remove()

    def commit(
        self,
        draft: Warehouse,
        *,
        append: Sequence[str] = (),
        replace: Sequence[str] = (),
        remove: DeleteFilter | None = None,
    ) -> None:
        """Atomically publish tables staged in one of this warehouse's drafts.

        Existing rows matching ``remove`` are deleted from the ``append`` tables in the same transaction.
        Only loads containing matching rows are rewritten.
        """
        staged_loads = {name: draft.current(name) for name in (*replace, *append)}
        for name in filter(self.exists, append):
            existing = self.history(name)[-1]
            incoming = draft.history(name)[-1]
            _require_compatible_schema(name, existing.schema, incoming.schema)
            if existing.buckets != incoming.buckets:
                raise ValueError(
                    f"Table {name} is stored in {existing.buckets}, not in {incoming.buckets}."
                )
            staged_loads[name] += (
                self._rewrite_without(name, remove, draft) if remove else []
            )
        audits = [load.audit for loads in staged_loads.values() for load in loads]
        with self._committing(audits) as commit_suffix:
            for name, loads in staged_loads.items():
                for i, load in enumerate(loads):
                    incremental_mode = "append" if load.mode == "replace" else load.mode
                    mode = "replace" if name in replace and i == 0 else incremental_mode
                    self._move_in(
                        load.folder, name, f"{mode}.{load.label}{commit_suffix}"
                    )

    def write(
        self,
        df: DataFrame,
        routes: Sequence[Route],
        mode: str,
        label: str | None = None,
        *,
        split: HashPartitionSpec | None = None,
        buckets: BucketSpec | None = None,
        evolve: bool = False,
        retires: Sequence[int] = (),
        verify: Callable[..., None] | None = None,
    ) -> dict[str, LoadAudit]:
        """Write to several tables in a single pass over ``df`` and commit them atomically.

        Each row goes to the first matching route. ``verify`` receives one staged DataFrame per route
        and can raise to abort the whole write. With ``evolve``, a route can add columns to its table.
        """
        label = label or uuid.uuid4().hex
        if "." in label or not _LOAD_FOLDER.fullmatch(f"0.{mode}.{label}"):
            raise ValueError(f"Bad mode {mode!r} or label {label!r}.")
        histories = {route.table: self.history(route.table) for route in routes}
        committed = {
            name: load.audit
            for name, loads in histories.items()
            for load in loads
            if load.label == label
        }
        if len(committed) == len(routes):
            return committed
        schemas = [
            StructType([df.schema[name] for name in route.columns]) for route in routes
        ]
        for (name, loads), schema in zip(histories.items(), schemas):
            if loads and mode != "replace":
                _require_compatible_schema(name, loads[-1].schema, schema, evolve)
                buckets = buckets or loads[-1].buckets
        if buckets and (split or len(routes) > 1):
            raise ValueError(
                "A bucketed table must be written on its own, and cannot be split as well."
            )

        metadata = {"split": split, "buckets": buckets, "retires": retires}
        staging = self.root / "_staging" / uuid.uuid4().hex
        try:
            start_time = time.monotonic()
            outputs = _write_routes(df, routes, split, buckets, staging / "written")
            elapsed = time.monotonic() - start_time
            if verify:
                readers = (self.spark.read.schema(schema) for schema in schemas)
                verify(
                    *(
                        reader.parquet(data_dir.path)
                        for reader, (data_dir, _) in zip(readers, outputs)
                    )
                )
            audits = [
                LoadAudit(route.table, label, count, elapsed)
                for route, (_, count) in zip(routes, outputs)
            ]
            with self._committing(audits) as commit_suffix:
                for audit, schema, (data_dir, _) in zip(audits, schemas, outputs):
                    record, load_dir = {
                        **metadata,
                        "schema": schema.jsonValue(),
                    }, staging / f"load-{audit.target}"
                    self._publish(
                        audit,
                        f"{mode}.{label}{commit_suffix}",
                        data_dir,
                        record,
                        load_dir,
                    )
        finally:
            staging.remove()
        return {audit.target: audit for audit in audits}

    def _commits(self) -> set[str]:
        return (
            set((self.root / "_commits").names())
            if self._pinned_commits is None
            else self._pinned_commits
        )

    @contextmanager
    def _committing(self, audits: Sequence[LoadAudit]) -> Iterator[str]:
        """Yield the commit suffix for the load directories, then create the commit marker on success.

        A single load needs no suffix or marker because its rename is already atomic.
        """
        commit_id = uuid.uuid4().hex if len(audits) > 1 else ""
        yield commit_id and f".{commit_id}"
        if commit_id:
            (self.root / "_commits" / commit_id).make_folder()
        for audit in () if self._is_draft else audits:
            audit.report()

    def _publish(
        self,
        audit: LoadAudit,
        dir_suffix: str,
        data_dir: Location,
        metadata: dict[str, Any],
        load_dir: Location,
    ) -> None:
        (load_dir / "audit.json").write_text(json.dumps({**asdict(audit), **metadata}))
        data_dir.move_to(load_dir / "rows")
        self._move_in(load_dir, audit.target, dir_suffix)

    def _move_in(self, load_dir: Location, name: str, dir_suffix: str) -> None:
        table_dir = self.root / name
        used_numbers = (
            int(m["number"])
            for m in map(_LOAD_FOLDER.fullmatch, table_dir.names())
            if m
        )
        table_dir.make_folder()
        load_dir.move_to(
            table_dir / f"{max(used_numbers, default=-1) + 1:06d}.{dir_suffix}"
        )

    def _rewrite_without(
        self, name: str, remove: DeleteFilter, draft: Warehouse
    ) -> list[StoredLoad]:
        """Stage a copy-on-write delete as one load in ``draft``. Return an empty list if no rows match."""
        loads = self.current(name)
        should_delete = column(remove.key).isin(*remove.values)
        number = F.regexp_extract(
            "_metadata.file_path", r".*/(\d+)\.[^/]*/rows/", 1
        ).cast("long")
        affected = sorted(
            row[0]
            for row in self.read(name)
            .filter(should_delete)
            .select(number)
            .distinct()
            .collect()
        )
        if not affected:
            return []
        affected_df = self.read_loads(
            [load for load in loads if load.number in affected]
        )
        remaining_df = _align_to_schema(
            affected_df.filter(~should_delete.eqNullSafe(True)), loads[-1].schema
        )
        draft.write(
            remaining_df,
            [Route(name, F.lit(True), remaining_df.columns)],
            "rewrite",
            retires=affected,
        )
        return draft.history(name)[-1:]


def _require_compatible_schema(
    name: str, existing: StructType, incoming: StructType, evolve: bool = False
) -> None:
    old, new = (
        {(field.name, field.dataType.simpleString()) for field in schema}
        for schema in (existing, incoming)
    )
    if not (old <= new if evolve else old == new) or len(
        {name.lower() for name, _ in new}
    ) < len(new):
        raise ValueError(
            f"Table {name} holds {existing.simpleString()}, not {incoming.simpleString()}."
        )


def _align_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Apply the column order and metadata of ``schema``. Missing columns are null; extra columns go last."""
    input_cols = {name.lower(): column(name) for name in df.columns}
    aligned_cols = [
        input_cols.pop(field.name.lower(), F.lit(None).cast(field.dataType)).alias(
            field.name, metadata=field.metadata
        )
        for field in schema
    ]
    return df.select(*aligned_cols, *input_cols.values())


def _write_routes(
    df: DataFrame,
    routes: Sequence[Route],
    split: HashPartitionSpec | None,
    buckets: BucketSpec | None,
    out_dir: Location,
) -> list[tuple[Location, int]]:
    """Write ``df`` in a single pass and return each route's output directory and row count."""
    route_ids = range(len(routes))
    route_col = F.coalesce(
        *(F.when(route.condition, i) for i, route in enumerate(routes))
    )
    counts = [F.expr(f"count_if(_route = {i}) AS route_{i}") for i in route_ids]
    observation = Observation()
    routed_df = df.withColumn("_route", route_col).observe(
        observation, F.expr("count_if(_route IS NULL) AS unrouted"), *counts
    )
    partitioning = {"_route": len(routes) > 1, "_part": split}
    if split:
        routed_df = routed_df.withColumn("_part", split.part()).hint(
            "rebalance", "_part"
        )
    partition_cols = [name for name, enabled in partitioning.items() if enabled]
    routed_df = routed_df.drop(*partitioning.keys() - partition_cols)
    if buckets:
        out_dir.make_folder()
        buckets.write(routed_df, unquote(out_dir.uri()))
    else:
        routed_df.write.parquet(out_dir.path, partitionBy=partition_cols or None)
    route_dirs = (
        [out_dir / f"_route={i}" for i in route_ids]
        if partitioning["_route"]
        else [out_dir]
    )
    for route_dir in route_dirs:
        route_dir.make_folder()
    metrics = observation.get
    if metrics["unrouted"]:
        raise ValueError(f"{metrics['unrouted']} rows meet the condition of no route.")
    return [(route_dirs[i], metrics[f"route_{i}"]) for i in route_ids]
