from __future__ import annotations

import os
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from unittest.mock import patch

import pytest
from pyspark.sql import SparkSession

from cinefold.session import build_session
from cinefold.sources.targets import Target
from cinefold.sources.warehouse import Warehouse
from tests.odd_catalog import generate_edge_case_tables, write_tables

JVM_OPTIONS = "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=256m -XX:+UseTransparentHugePages"


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> Iterator[SparkSession]:
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        # Use a large UTC offset and daylight saving to expose any dependence on the session time zone.
        "spark.sql.session.timeZone": "America/Los_Angeles",
        # The suite runs thousands of tiny queries, so minimize JIT compilation and retained UI history.
        "spark.driver.extraJavaOptions": JVM_OPTIONS,
        "spark.sql.ui.retainedExecutions": "10",
        "spark.ui.retainedStages": "10",
        "spark.ui.retainedJobs": "10",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_dir() -> str:
    """Return the path to the supplied sample catalog, which is large enough for model training."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip("TEST_DATA_DIR does not name the folder of the sample tables.")
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory) -> str:
    """Write a small catalog consisting mostly of edge cases and return its path."""
    return write_tables(tmp_path_factory.mktemp("odd"), generate_edge_case_tables())


@pytest.fixture
def warehouse(spark, tmp_path) -> Warehouse:
    return Warehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture(params=["warehouse", "embedded"])
def target(request) -> Target:
    return request.getfixturevalue(request.param)


@pytest.fixture
def configure(spark):
    """Yield a function that overrides Spark session settings for the duration of one test."""
    original_conf = {}

    def set_conf(settings: dict[str, str]) -> None:
        for key, value in settings.items():
            original_conf.setdefault(key, spark.conf.get(key))
            spark.conf.set(key, value)

    yield set_conf
    for key, value in original_conf.items():
        spark.conf.set(key, value)


@pytest.fixture
def crash():
    """Return a context manager that simulates a crash just before publishing a load. Earlier loads proceed."""
    original_move_in = Warehouse._move_in

    @contextmanager
    def crash_before_publish(table: str, after_loads: int = 0) -> Iterator[None]:
        def failing_move_in(warehouse, load_dir, name, dir_suffix) -> None:
            if (
                name == table
                and not warehouse._is_draft
                and len(warehouse.history(table)) >= after_loads
            ):
                raise RuntimeError("simulated crash")
            original_move_in(warehouse, load_dir, name, dir_suffix)

        with patch.object(Warehouse, "_move_in", failing_move_in), pytest.raises(
            Exception, match="simulated"
        ):
            yield

    return crash_before_publish
