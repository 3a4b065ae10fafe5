"""Access to each stage of the film job for a directory of input tables."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from cinefold.operators.records import parse_records
from cinefold.operators.skew import repartition_small_input
from cinefold.plans.metadata import clean_metadata
from cinefold.plans.movies import film_credits, match_sources, reconcile
from cinefold.plans.wiki import clean_wiki
from cinefold.sources.inputs import read_input
from cinefold.sources.targets import create_table
from cinefold.sources.warehouse import Warehouse


@dataclass(frozen=True)
class Catalog:
    """Lazy query plans over the tables in ``data_dir``."""

    spark: SparkSession
    data_dir: str

    def table(self, name: str) -> DataFrame:
        """Read a raw input table."""
        return read_input(self.spark, self.data_dir, name)

    def records(self, name: str = "wiki_records") -> DataFrame:
        """Return all scraped rows with a parsed ``rec`` column, null where parsing fails."""
        raw_records = self.table(name)
        return parse_records(
            repartition_small_input(raw_records, raw_records.columns[0])
        )

    def objects(self, name: str = "wiki_records") -> DataFrame:
        """Return the scraped rows that contain a JSON object."""
        return self.records(name).filter("rec IS NOT NULL")

    def pages(self) -> DataFrame:
        """Return one cleaned page per film."""
        return clean_wiki(self.records())

    def export(self) -> DataFrame:
        """Return the raw metadata export, with its fields as strings."""
        return self.table("film_metadata")

    def metadata(self) -> DataFrame:
        """Return the cleaned, typed metadata rows."""
        return clean_metadata(self.export())

    def matches(self) -> DataFrame:
        """Join pages to metadata rows, including false matches."""
        return match_sources(self.pages(), self.metadata())

    def movies(self, *extra_cols: str) -> DataFrame:
        """Return the film table with ``extra_cols`` from the matched rows appended."""
        return reconcile(self.matches(), *extra_cols)

    def credits(self) -> DataFrame:
        """Return one row per film, job and person."""
        return film_credits(self.movies())

    def ratings(self) -> DataFrame:
        """Return the raw ratings."""
        return self.table("ratings")


def materialize_table(name: str, df: DataFrame) -> DataFrame:
    """Create table ``name`` in a temporary warehouse and read it back."""
    warehouse = Warehouse.temporary(df.sparkSession)
    create_table(df, warehouse, name)
    return warehouse.read(name)
