"""Tests that compressed and uncompressed files read the same. All corrupt and malformed input is synthetic."""

from __future__ import annotations

import bz2
import gzip
import io
import json
import lzma
import zipfile
import zlib
from functools import partial
from random import Random

import pyarrow as pa
import pytest

from cinefold.jobs.ingest import RATINGS
from cinefold.queries import loads
from cinefold.sources.compression import CHUNK_BYTES, UnreadableFileError, decompress
from tests.comparison import assert_rows


def zipped(
    content: bytes, others: tuple[str, ...] = ("folder/", "__MACOSX/._data")
) -> bytes:
    with io.BytesIO() as buffer:
        with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
            for name in others:
                archive.writestr(name, b"")
            archive.writestr("folder/data", content)
        return buffer.getvalue()


COMPRESSORS = {
    "gz": gzip.compress,
    "deflate": zlib.compress,
    "bz2": bz2.compress,
    "zst": partial(pa.compress, codec="zstd", asbytes=True),
    "xz": partial(lzma.compress, preset=0),
    "zip": zipped,
    "lz4": partial(pa.compress, codec="lz4", asbytes=True),
}


def decompress_chunks(compressed: bytes, extension: str) -> list[bytes]:
    return list(decompress(pa.BufferReader(compressed), f"data.{extension}"))


@pytest.fixture
def both_ways(tmp_path):
    """Return a function that writes texts to a plain and a compressed directory, cycling through the codecs."""

    def write_files(texts: list[str]) -> list[str]:
        plain_dir = tmp_path / "plain"
        compressed_dir = tmp_path / "com pressed"
        extensions = list(COMPRESSORS)
        plain_dir.mkdir()
        compressed_dir.mkdir()
        for file_no, text in enumerate(texts):
            extension = extensions[file_no % len(extensions)]
            (plain_dir / f"{file_no}.txt").write_bytes(text.encode())
            (compressed_dir / f"{file_no}.txt.{extension}").write_bytes(
                COMPRESSORS[extension](text.encode())
            )
        for directory in (plain_dir, compressed_dir):
            (directory / "98.txt").write_bytes(texts[0].encode())
        (plain_dir / "99.txt").touch()
        (compressed_dir / "99.txt.gz").touch()
        return [str(plain_dir), str(compressed_dir)]

    return write_files


@pytest.mark.parametrize("ending", COMPRESSORS)
def test_chunk_size_is_bounded_regardless_of_compression_ratio(ending):
    content = bytes(2 * CHUNK_BYTES) + Random(1).randbytes(1_000)
    chunks = decompress_chunks(COMPRESSORS[ending](content), ending)
    assert b"".join(chunks) == content and max(map(len, chunks)) <= CHUNK_BYTES


@pytest.mark.parametrize("ending", ["gz", "bz2", "zst", "xz", "lz4"])
def test_concatenated_streams_are_fully_read(ending):
    assert (
        b"".join(
            decompress_chunks(
                COMPRESSORS[ending](b"one,") + COMPRESSORS[ending](b"two"), ending
            )
        )
        == b"one,two"
    )


@pytest.mark.parametrize("ending", COMPRESSORS)
def test_truncated_file_or_wrong_extension_raises(ending):
    content = b"".join(b"%d,7,3.5,9\n" % user_id for user_id in range(5_000))
    for invalid_bytes in (COMPRESSORS[ending](content)[:-30], content):
        with pytest.raises(UnreadableFileError, match=f"data.{ending}"):
            decompress_chunks(invalid_bytes, ending)


def test_multi_file_archive_raises():
    with pytest.raises(UnreadableFileError, match="one visible file, not 2"):
        decompress_chunks(zipped(b"", ("links.csv",)), "zip")


def test_compressed_etl_matches_uncompressed_etl(spark, odd_dir):
    expected = loads.run_etl(spark, odd_dir).collect()
    assert expected
    assert_rows(loads.compressed_etl(spark, odd_dir), expected)
