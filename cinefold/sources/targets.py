"""Common load target interface for Parquet warehouses and SQL databases."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from contextlib import AbstractContextManager
from dataclasses import dataclass
from typing import TYPE_CHECKING, NamedTuple, Protocol

from pyspark.sql import DataFrame, SparkSession

if TYPE_CHECKING:
    from cinefold.sources.warehouse import Warehouse

AUDIT_SCHEMA = "target string, label string, rows_loaded bigint, elapsed_s double"

log = logging.getLogger(__name__)


class TableExistsError(RuntimeError):
    """Raised when creating a table that already exists. The target is left unchanged."""


@dataclass(frozen=True)
class LoadAudit:
    """Audit record for a single load, stored by the target along with the loaded rows."""

    target: str
    label: str
    rows_loaded: int
    elapsed_s: float

    def report(self) -> LoadAudit:
        """Log this audit record and return it."""
        log.info(
            "Loaded %d rows into %s in %.2f s",
            self.rows_loaded,
            self.target,
            self.elapsed_s,
        )
        return self


class DeleteFilter(NamedTuple):
    """Delete predicate matching rows whose integer column ``key`` is in ``values``."""

    key: str
    values: Sequence[int]


class Target(Protocol):
    """A set of named tables. Every write is atomic and records one audit row per table.

    To update several tables in one transaction, stage them in a draft::

        with target.draft() as draft:
            draft.replace("movies", movies)
            draft.append("ratings", ratings)
            target.commit(draft, replace=["movies"], append=["ratings"])

    If this fails at any point, either all of the tables are updated or none are.
    """

    spark: SparkSession

    @property
    def batch_bytes(self) -> int: ...

    def exists(self, name: str) -> bool: ...

    def append(
        self, name: str, df: DataFrame, *, evolve: bool = False
    ) -> LoadAudit: ...

    def replace(self, name: str, df: DataFrame) -> LoadAudit: ...

    def draft(self) -> AbstractContextManager[Warehouse]: ...

    def commit(
        self,
        draft: Warehouse,
        *,
        append: Sequence[str] = (),
        replace: Sequence[str] = (),
        remove: DeleteFilter | None = None,
    ) -> None: ...

    def read(self, name: str) -> DataFrame: ...

    def audit(self) -> DataFrame: ...


def require_absent(target: Target, name: str) -> None:
    """Raise ``TableExistsError`` if the table exists."""
    if target.exists(name):
        raise TableExistsError(f"Table {name} already exists.")


def create_table(
    df: DataFrame, target: Target, name: str, mode: str = "errorifexists"
) -> LoadAudit:
    """Create a table from ``df``. Raise if it already exists, unless ``mode`` is ``overwrite``."""
    if mode not in ("errorifexists", "overwrite"):
        raise ValueError(f"Unknown mode {mode!r}.")
    if mode == "errorifexists":
        require_absent(target, name)
    return target.replace(name, df)


def append_table(
    df: DataFrame, target: Target, name: str, evolve: bool = False
) -> LoadAudit:
    """Append rows to a table, creating it if it does not exist.

    ``evolve`` enables schema evolution: new columns are added to the table, and missing columns are
    filled with nulls. Existing rows are never rewritten, and column types never change.
    """
    return target.append(name, df, evolve=evolve)


def read_load_audit(target: Target) -> DataFrame:
    """Return one row per load into ``target``: table, label, rows loaded and elapsed seconds."""
    return target.audit()
