"""Tests for serializing pages and loading them into a host partition. All pages are synthetic."""

from __future__ import annotations

import pyarrow as pa

from cinefold.llm.host_part import HostPartition, BoilerplateThresholds, pack_blocks
from cinefold.llm.html_blocks import read_blocks, read_pages


def test_pack_blocks_compresses_with_zstd():
    packed = pack_blocks(read_blocks("<p>some words" * 100))
    assert len(packed["data"]) < packed["size"] / 10
    assert pa.decompress(
        packed["data"], packed["size"], "zstd", asbytes=True
    ).startswith(b"some words\n")


def test_empty_unicode_and_long_pages_round_trip():
    pages = list(
        read_pages(["", "<p> ", "<h1>é\0\U0001f600</h1><nav>a\n\nb", "long " * 500_000])
    )
    rows = [
        {"blocks": pack_blocks(blocks), "content": n, "speaks": True}
        for n, blocks in enumerate(pages)
    ]
    partition = HostPartition(pa.Table.from_pylist(rows), BoilerplateThresholds())
    unpacked = [
        (text.decode(), *metadata)
        for text, metadata in zip(partition.texts, partition.blocks.tolist())
    ]
    assert partition.per_page.tolist() == [0, 0, 2, 1]
    assert unpacked == [block for blocks in pages for block in blocks]
