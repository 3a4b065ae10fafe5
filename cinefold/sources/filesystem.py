"""File system operations that Spark's readers and writers do not provide."""

from __future__ import annotations

from collections.abc import Iterable
from functools import cached_property

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def get_scan_files(scan: DataFrame) -> DataFrame:
    """Return the ``file_path`` of every file in Spark's listing for ``scan``, including empty files."""
    spark = scan.sparkSession
    paths = (
        getattr(spark._jvm, "scala.Predef")
        .genericWrapArray(scan._jdf.inputFiles())
        .toSeq()
    )
    string_encoder = getattr(spark._jvm, "org.apache.spark.sql.Encoders").STRING()
    listing = DataFrame(
        spark._jsparkSession.createDataset(paths, string_encoder).toDF(), spark
    )
    # Normalize the listing's ``file:///x`` to the ``file:/x`` form that scans report.
    return listing.select(
        F.regexp_replace("value", r"\A([^/]*:)///", "$1/").alias("file_path")
    )


class Location:
    """A file or directory on any Hadoop file system that the session can access."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.path = str(path).rstrip("/")

    def __truediv__(self, name: str) -> Location:
        return Location(self.spark, f"{self.path}/{name}")

    def __repr__(self) -> str:
        return f"Location({self.path!r})"

    @cached_property
    def _path(self) -> JavaObject:
        return getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self.path)

    @cached_property
    def _files(self) -> JavaObject:
        return self._path.getFileSystem(self.spark._jsc.hadoopConfiguration())

    def uri(self) -> str:
        """Return the absolute, percent-encoded URI with mounts resolved. The path must exist."""
        return self._files.resolvePath(self._path).toUri().toASCIIString()

    def is_mounted(self) -> bool:
        """Return whether the path uses a ViewFS mount table, which only Hadoop can resolve."""
        return self._files.getUri().getScheme() == "viewfs"

    def exists(self) -> bool:
        return self._files.exists(self._path)

    def names(self, prefix: str = "") -> list[str]:
        """Return the sorted entry names starting with ``prefix``, or ``[]`` if the directory is missing."""
        if not self.exists():
            return []
        jvm = self.spark._jvm
        paths = getattr(jvm, "org.apache.hadoop.fs.FileUtil").stat2Paths(
            self._files.listStatus(self._path)
        )
        # Concatenate in the JVM: fetching thousands of names individually over Py4J takes seconds.
        listing = getattr(jvm, "scala.Predef").genericWrapArray(paths).mkString("\n")
        names = (path.rpartition("/")[2] for path in listing.splitlines())
        return sorted(name for name in names if name.startswith(prefix))

    def make_folder(self) -> None:
        self._files.mkdirs(self._path)

    def read_text(self) -> str:
        stream = self._files.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, text: str) -> None:
        self.write([text.encode()])

    def write(self, chunks: Iterable[bytes]) -> None:
        """Write ``chunks`` to a new file. Fails if the file already exists."""
        stream = self._files.create(self._path, False)
        try:
            for chunk in chunks:
                stream.write(chunk)
        finally:
            stream.close()

    def move_to(self, target: Location) -> None:
        """Rename this path to ``target``. Fails if the target already exists."""
        if target.exists() or not self._files.rename(self._path, target._path):
            raise OSError(f"Cannot move {self.path} to {target.path}.")

    def remove(self) -> None:
        """Delete this path recursively. Use only for directories created by this run."""
        self._files.delete(self._path, True)

    def remove_on_exit(self) -> None:
        """Like ``remove``, but deferred until the application exits."""
        self._files.deleteOnExit(self._path)
