"""Read-only arrays shared by all Python workers on an executor.

Every worker unpickles its own copy of a broadcast variable. These arrays are instead written to one
file in the shared scratch directory. Spark copies it to each executor, including those added later,
and workers memory-map it.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark import SparkFiles
from pyspark.sql import SparkSession

from cinefold.scratch import scratch_location

_ALIGNMENT = 8
_WRITE_BYTES = 8 << 20


@dataclass(frozen=True)
class SharedArrays:
    """A handle small enough to serialize with each task. ``layout`` lists each array's dtype and length."""

    file_name: str
    layout: Sequence[tuple[str, int]]

    @classmethod
    def publish(cls, spark: SparkSession, arrays: Sequence[np.ndarray]) -> SharedArrays:
        location = scratch_location(spark, "arrays")
        padded = (
            values.tobytes() + bytes(_ALIGNMENT - values.nbytes % _ALIGNMENT)
            for values in arrays
        )
        location.write(
            data[start : start + _WRITE_BYTES]
            for data in padded
            for start in range(0, len(data), _WRITE_BYTES)
        )
        spark.sparkContext.addFile(location.uri())
        return cls(
            location.path.rpartition("/")[2],
            [(values.dtype.str, len(values)) for values in arrays],
        )

    def open(self) -> list[np.ndarray]:
        """Return the memory-mapped arrays. Call this inside a task."""
        mapped = np.memmap(SparkFiles.get(self.file_name), mode="r")
        arrays = []
        offset = 0
        for dtype, length in self.layout:
            arrays.append(np.frombuffer(mapped, dtype, length, offset))
            offset += (arrays[-1].nbytes // _ALIGNMENT + 1) * _ALIGNMENT
        return arrays
