"""Streaming decompression with memory usage independent of file size."""

from __future__ import annotations

import lzma
import zipfile
import zlib
from bisect import bisect_left
from collections.abc import Callable, Iterator
from functools import partial
from typing import BinaryIO

import pyarrow as pa

CHUNK_BYTES = 4 << 20

# Magic number written by the ``lz4`` CLI. Hadoop uses the same extension for its own framing format.
_LZ4_FRAME_MAGIC = b"\x04\x22\x4d\x18"


class UnreadableFileError(OSError):
    """Raised when a compressed file is truncated, is corrupt, or does not match its extension."""


def _pieces(stream: BinaryIO) -> Iterator[bytes]:
    return iter(partial(stream.read, CHUNK_BYTES), b"")


def _decompress_arrow_stream(codec: str, packed: pa.NativeFile) -> Iterator[bytes]:
    return _pieces(pa.CompressedInputStream(packed, codec))


def _decompress_xz_stream(packed: pa.NativeFile) -> Iterator[bytes]:
    return _pieces(lzma.LZMAFile(packed))


def _decompress_zip_member(packed: pa.NativeFile) -> Iterator[bytes]:
    archive = zipfile.ZipFile(packed)
    members = [
        name
        for name in archive.namelist()
        if name.rpartition("/")[2][:1] not in ("", ".")
    ]
    if len(members) != 1:
        raise zipfile.BadZipFile(
            f"An archive must hold one visible file, not {len(members)}."
        )
    return _pieces(archive.open(members[0]))


def _decompress_hadoop_blocks(
    expand: Callable[[bytes, int], bytes], packed: pa.NativeFile
) -> Iterator[bytes]:
    """Decompress Hadoop blocks, each an uncompressed size followed by one or more length-prefixed chunks."""

    def read_exact(n_bytes: int) -> bytes:
        if packed.tell() + n_bytes > packed.size():
            raise EOFError("The file ends inside a block.")
        return packed.read(n_bytes)

    while packed.tell() < packed.size():
        remaining_bytes = int.from_bytes(read_exact(4))
        while remaining_bytes > 0:
            decompressed = expand(
                read_exact(int.from_bytes(read_exact(4))), remaining_bytes
            )
            remaining_bytes -= len(decompressed)
            yield decompressed


def _decompress_snappy_chunk(chunk: bytes, max_bytes: int) -> bytes:
    """Decompress a Snappy chunk, reading its uncompressed size from the leading varint."""
    size = 0
    for index, byte in enumerate(chunk[:5]):
        size |= (byte & 0x7F) << 7 * index
        if byte < 0x80:
            break
    return pa.decompress(chunk, min(size, max_bytes), "snappy", asbytes=True)


def _decompress_lz4_chunk(chunk: bytes, max_bytes: int) -> bytes:
    """Decompress a raw LZ4 chunk.

    The uncompressed size is not stored, so binary search for the smallest buffer that fits the output.
    """

    def can_decompress(size: int) -> bool:
        try:
            pa.decompress(chunk, size, "lz4_raw")
        except OSError:
            return False
        return True

    # LZ4's compression ratio is at most 255:1, and most chunks fill the remainder of their block.
    upper_bound = min(max_bytes, 255 * len(chunk) + 1)
    size = (
        bisect_left(range(upper_bound), True, key=can_decompress)
        if can_decompress(upper_bound - 1)
        else upper_bound
    )
    return pa.decompress(chunk, size, "lz4_raw", asbytes=True)


def _decompress_lz4_stream(packed: pa.NativeFile) -> Iterator[bytes]:
    is_frame = packed.read(len(_LZ4_FRAME_MAGIC)) == _LZ4_FRAME_MAGIC
    packed.seek(0)
    return (
        _decompress_arrow_stream("lz4", packed)
        if is_frame
        else _decompress_hadoop_blocks(_decompress_lz4_chunk, packed)
    )


# Maps each supported file extension to its decompressor.
DECOMPRESSORS: dict[str, Callable[[pa.NativeFile], Iterator[bytes]]] = {
    "gz": partial(_decompress_arrow_stream, "gzip"),
    "deflate": partial(_decompress_arrow_stream, "gzip"),
    "bz2": partial(_decompress_arrow_stream, "bz2"),
    "zst": partial(_decompress_arrow_stream, "zstd"),
    "xz": _decompress_xz_stream,
    "zip": _decompress_zip_member,
    "lz4": _decompress_lz4_stream,
    "snappy": partial(_decompress_hadoop_blocks, _decompress_snappy_chunk),
}


def decompress(packed: pa.NativeFile, file_name: str) -> Iterator[bytes]:
    """Yield decompressed chunks, choosing the codec by file extension.

    An empty file yields nothing; a corrupt file raises ``UnreadableFileError``.
    """
    try:
        yield from (
            DECOMPRESSORS[file_name.rpartition(".")[2]](packed) if packed.size() else ()
        )
    except (OSError, EOFError, lzma.LZMAError, zipfile.BadZipFile, zlib.error) as error:
        raise UnreadableFileError(f"Cannot unpack {file_name}: {error}") from error
