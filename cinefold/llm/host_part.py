"""Count repeated passages and remove boilerplate within one partition of a host's pages.

The pages are concatenated into one stream of words and markup tokens. A *passage* is a shingle: the
hash of ``min_tokens`` consecutive tokens. Longer repeats are chains of passages. All counts are
additive across a host's partitions, and blocks are classified using the host-level totals.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from cinefold.llm.arrays import (
    GOLDEN_GAMMA,
    distinct,
    mix64,
    segment_ids,
    concat_ranges,
    find_runs,
    segment_offsets,
    segment_sums,
)
from cinefold.llm.html_blocks import ARTICLE, FURNITURE, UNMARKED, Block, score_region
from cinefold.llm.suffix_array import RepeatedSubstrings, find_repeated_substrings
from cinefold.llm.words import split_words

# Parallel arrays keyed by column name. Slot counts are sorted by ``slot``.
Counts = Mapping[str, np.ndarray]

# Hash of the empty token sequence. Every page contains it, so its count is the page count.
_EMPTY_PASSAGE = 0

# Compression codec and level for shuffled pages.
_CODEC = ("zstd", 3)

_BLOCK_METADATA_DTYPE = np.dtype(
    list(zip(Block._fields[1:], "<u4 ? ? ? <i4 <i4 <i4 i1 i1".split(), strict=True))
)


@dataclass(frozen=True)
class BoilerplateThresholds:
    """Repetition thresholds for boilerplate. Each pair is (minimum page count, minimum page fraction)."""

    min_tokens: int = 6
    repeated: tuple[int, float] = (2, 0.0)
    sitewide: tuple[int, float] = (3, 0.5)
    sitewide_in_article: tuple[int, float] = (5, 0.8)
    slot_coverage: float = 0.7


def pack_blocks(blocks: list[Block]) -> dict[str, bytes | int]:
    """Serialise and compress a page for the shuffle: one line per block, a blank line, then block metadata."""
    lines = "\n".join(block.text for block in blocks).encode(errors="replace")
    payload = (
        lines
        + b"\n\n"
        + np.array([block[1:] for block in blocks], _BLOCK_METADATA_DTYPE).tobytes()
    )
    return {
        "data": pa.Codec(*_CODEC).compress(payload, asbytes=True),
        "size": len(payload),
    }


def _decompress(data: bytes, size: int) -> bytes:
    return pa.Codec(*_CODEC).decompress(data, size, asbytes=True)


class HostPartition:
    """One partition of a host's pages, with columns ``id, url, blocks, content, speaks``.

    Only pages with ``speaks`` set contribute to counts, deduplicated by ``content``.
    """

    def __init__(self, pages: pa.Table, thresholds: BoilerplateThresholds) -> None:
        self.pages, self.thresholds = pages, thresholds
        lines, metadata = zip(
            *(
                _decompress(**page).split(b"\n\n", 1)
                for page in pages["blocks"].to_pylist()
            )
        )
        self.texts = [text for page in lines if page for text in page.split(b"\n")]
        self.per_page = (
            np.fromiter(map(len, metadata), np.int64) // _BLOCK_METADATA_DTYPE.itemsize
        )
        self.blocks = np.frombuffer(b"".join(metadata), _BLOCK_METADATA_DTYPE)
        slots = self.blocks["slot"].astype(np.int64)
        zones = self.blocks["zone"]
        self.slot_names, self.slots = np.unique(slots, return_inverse=True)
        self.in_article = zones == ARTICLE
        self.furniture = (zones == FURNITURE) | (zones == UNMARKED) & self.blocks[
            "is_link"
        ]

        # Prefix each block with its slot token, repeated as padding so even a one-word block fills a passage.
        words = split_words(self.texts)
        self.n_words = words.per_text
        n_tokens = np.maximum(self.n_words + 1, thresholds.min_tokens)
        self.tokens = np.repeat(mix64(slots, 1), n_tokens)
        self.word_places = concat_ranges(
            np.cumsum(n_tokens) - self.n_words, self.n_words
        )
        self.tokens[self.word_places] = words.hashes
        tokens_per_page = segment_sums(n_tokens, self.per_page)
        self.page_of = segment_ids(tokens_per_page)
        self.room = np.cumsum(tokens_per_page)[self.page_of] - np.arange(
            len(self.tokens)
        )

        eligible = np.flatnonzero(pages["speaks"].to_numpy())
        self.counted = np.zeros(len(pages), bool)
        self.counted[
            eligible[
                np.unique(pages["content"].to_numpy()[eligible], return_index=True)[1]
            ]
        ] = True

    def find_passages(self, min_pages: int) -> Counts:
        """Find passages on at least ``min_pages`` pages of this partition, using a suffix array."""
        repeats = find_repeated_substrings(
            self.tokens, self.room, self.thresholds.min_tokens, singles=min_pages < 2
        )
        n_pages = repeats.support(self.page_of, self.counted)
        frequent = n_pages >= min_pages
        passages = self._passages()[
            repeats.starts[find_runs(repeats.intervals)[0][frequent]]
        ]
        order = _first_occurrence_indices(passages)
        return {"passage": passages[order], "n_pages": n_pages[frequent][order]}

    def count_prefixes(self, n_bits: int) -> Counts:
        """Sum the page counts of all passages, grouped by the first ``n_bits`` of their hashes."""
        counts = self.find_passages(0)
        prefixes = _hash_prefixes(counts["passage"], n_bits)
        starts, lengths = find_runs(prefixes)
        return {
            "passage": prefixes[starts],
            "n_pages": segment_sums(counts["n_pages"], lengths),
        }

    def count_pages(self, prefixes: Counts, n_bits: int) -> Counts:
        """Count pages per passage in this partition, for passages matching one of the hash prefixes."""
        local_passages = self._passages()[self.room >= self.thresholds.min_tokens]
        is_candidate = pc.is_in(
            _hash_prefixes(local_passages, n_bits), pa.array(prefixes["passage"])
        )
        passages = {"passage": distinct(local_passages[np.asarray(is_candidate)])}
        return {
            **passages,
            "n_pages": self._locate(passages).support(self.page_of, self.counted),
        }

    def count_witnesses(self, passages: Counts) -> Counts:
        """Count original pages per passage: those with a content block that ``passages`` do not cover.

        Shared text only indicates a template, rather than a duplicate, if the page also has unique text.
        """
        repeats = self._locate(passages)
        is_unique = (
            ~self._mostly_covered(repeats, np.ones(repeats.n_intervals, bool))
            & ~self.furniture
        )
        is_original = self.counted & (self._words_per_page(is_unique) > 0)
        return {
            "passage": np.append(passages["passage"], _EMPTY_PASSAGE),
            "n_pages": np.append(
                repeats.support(self.page_of, is_original), is_original.sum()
            ),
        }

    def count_slots(self, passage_counts: Counts) -> Counts:
        """Count words per slot on counted pages: total, repeated, unmarked-article candidates, and both.

        A marked article that is mostly repeated text is a near-duplicate and is excluded from the counts.
        """
        repeated, sitewide = self._coverage(passage_counts)
        candidate = ~sitewide & ~self.furniture & ~self.in_article
        masks = {
            "n_words": True,
            "n_repeated": repeated,
            "n_open": candidate,
            "n_both": candidate & repeated,
        }
        article = self.in_article & ~sitewide
        is_duplicate = self._words_per_page(article & repeated) > self._words_per_page(
            article & ~repeated
        )
        in_duplicate = self.in_article & np.repeat(is_duplicate, self.per_page)
        n_words = self.n_words * (
            np.repeat(self.counted, self.per_page) & ~in_duplicate
        )
        counts = {
            name: np.bincount(self.slots, n_words * mask)
            for name, mask in masks.items()
        }
        return {
            "slot": self.slot_names,
            **{name: sums.astype(np.int64) for name, sums in counts.items()},
        }

    def clean(self, passage_counts: Counts, slot_counts: Counts) -> pa.Table:
        """Extract each page's main text, using host-level counts for passages and this partition's slots."""
        repeated, sitewide = self._coverage(passage_counts)
        in_template = slot_counts[
            "n_repeated"
        ] >= self.thresholds.slot_coverage * np.maximum(slot_counts["n_words"], 1)
        boilerplate = sitewide | repeated & in_template[self.slots]
        in_main = self._main_region(~boilerplate)
        unique = in_main & ~boilerplate
        slot_weights = (slot_counts["n_open"] - in_template * slot_counts["n_both"])[
            self.slots
        ]
        article = in_main & (
            self.in_article
            | self._around_main_slot(unique & ~self.in_article, slot_weights)
        )
        # Headings, cells and quotations can recur across articles. Only long, sitewide ones are boilerplate.
        is_structure = self.blocks["is_structure"] & ~(sitewide & self._is_long())
        is_content = article & (unique | is_structure)
        is_content |= self._titles(is_content) & ~boilerplate
        offsets = np.append(0, np.cumsum(segment_sums(is_content, self.per_page)))
        texts = pa.array(self.texts, pa.string()).filter(is_content)
        return pa.table(
            {
                "id": self.pages["id"],
                "url": self.pages["url"],
                "text": pc.binary_join(pa.ListArray.from_arrays(offsets, texts), " "),
                "n_repeated_words": self._words_per_page(~is_content & boilerplate),
                "n_furniture_words": self._words_per_page(~is_content & ~boilerplate),
            }
        )

    def _passages(self) -> np.ndarray:
        """Hash the passage starting at each token. Hashes are invalid where ``room < min_tokens``."""
        hashes = np.zeros_like(self.tokens)
        for offset in range(self.thresholds.min_tokens):
            hashes = hashes * GOLDEN_GAMMA + np.roll(self.tokens, -offset)
        return hashes.view(np.int64)

    def _locate(self, passages: Counts) -> RepeatedSubstrings:
        passage_idx = (
            pc.index_in(self._passages(), pa.array(passages["passage"]))
            .fill_null(-1)
            .to_numpy()
        )
        starts = np.flatnonzero(
            (passage_idx >= 0) & (self.room >= self.thresholds.min_tokens)
        )
        intervals = passage_idx[starts].astype(np.int64)
        return RepeatedSubstrings(
            self.thresholds.min_tokens, starts, intervals, len(passages["passage"])
        )

    def _words_per_page(self, block_mask: np.ndarray) -> np.ndarray:
        return segment_sums(self.n_words * block_mask, self.per_page)

    def _is_long(self) -> np.ndarray:
        """Return a mask of blocks long enough to fill a passage without padding."""
        return self.n_words + 1 >= self.thresholds.min_tokens

    def _mostly_covered(
        self, repeats: RepeatedSubstrings, passage_mask: np.ndarray
    ) -> np.ndarray:
        covered = repeats.covered(passage_mask, len(self.tokens))
        return 2 * segment_sums(covered[self.word_places], self.n_words) > self.n_words

    def _coverage(self, passage_counts: Counts) -> tuple[np.ndarray, np.ndarray]:
        """Return masks of repeated and sitewide blocks. Sitewide blocks are boilerplate in any slot."""
        repeats = self._locate(passage_counts)
        n_originals = passage_counts["n_pages"][
            passage_counts["passage"] == _EMPTY_PASSAGE
        ].sum()

        def is_frequent(min_pages: int, min_fraction: float) -> np.ndarray:
            threshold = max(min_pages, min_fraction * n_originals)
            return self._mostly_covered(repeats, passage_counts["n_pages"] >= threshold)

        strict_sitewide = (
            is_frequent(*self.thresholds.sitewide_in_article) & self._is_long()
        )
        has_content = np.repeat(
            self._words_per_page(self.in_article & ~strict_sitewide) > 0, self.per_page
        )
        sitewide = np.where(
            self.in_article,
            strict_sitewide & has_content,
            is_frequent(*self.thresholds.sitewide),
        )
        return is_frequent(*self.thresholds.repeated), sitewide

    def _main_region(self, unique: np.ndarray) -> np.ndarray:
        """Return a mask of the blocks in each page's best region, scored by its ``unique`` words.

        Ties go to the earliest region. If none has a positive score, fall back to the non-``FURNITURE``
        region with the highest markup ``credit``.
        """
        blocks = self.blocks
        page_ids = segment_ids(self.per_page)
        _, first_idx, regions = np.unique(
            page_ids << 32 | blocks["region"], return_index=True, return_inverse=True
        )
        body_words = self.n_words * (
            unique & ~blocks["is_headline"] & ~blocks["is_link"]
        )
        credits = blocks["credit"][first_idx]
        is_furniture = blocks["zone"][first_idx] == FURNITURE
        scores = score_region(np.bincount(regions, body_words), credits)
        order = np.lexsort((-credits, is_furniture, -scores, page_ids[first_idx]))
        is_best = np.zeros(len(first_idx), bool)
        is_best[order[find_runs(page_ids[first_idx][order])[0]]] = True
        return (is_best & ((scores > 0) | ~is_furniture))[regions] & (
            self.in_article | ~blocks["is_link"]
        )

    def _titles(self, is_body: np.ndarray) -> np.ndarray:
        """Return a mask of headlines that immediately precede a body block, even outside its region."""
        page_ids = segment_ids(self.per_page)
        is_headline = self.blocks["is_headline"]
        precedes_body = np.zeros_like(is_body)
        precedes_body[:-1] = (is_body & ~is_headline)[1:] & (
            page_ids[1:] == page_ids[:-1]
        )
        return precedes_body & is_headline & ~self.furniture

    def _around_main_slot(
        self, unique: np.ndarray, slot_weights: np.ndarray
    ) -> np.ndarray:
        """Infer which blocks belong to the article on pages without article markup.

        The body is the slot with the most ``unique`` words across the host. The article spans the
        smallest element enclosing that body, extended back to a headline, which excludes teasers and
        comments in other elements. If that element is the whole page, the article runs from the first
        unique block to the last.
        """
        article_mask = np.zeros_like(unique)
        weights = (slot_weights + 1) * unique
        depths, shared_depths, is_headline = (
            self.blocks[name] for name in ("depth", "shared_depth", "is_headline")
        )
        for start, end in zip(segment_offsets(self.per_page), np.cumsum(self.per_page)):
            if not unique[start:end].any():
                continue
            first, last = (
                start
                + np.flatnonzero(weights[start:end] == weights[start:end].max())[
                    [0, -1]
                ]
            )
            depth = shared_depths[first + 1 : last + 1].min(initial=depths[first] - 1)
            breaks = start + np.flatnonzero(shared_depths[start:end] < depth)
            headlines = start + np.flatnonzero(
                is_headline[start:last] & unique[start:last]
            )
            first = breaks[breaks <= first].max(initial=start)
            stop = breaks[breaks > last].min(initial=end)
            if (first, stop) == (start, end):
                first, stop = (
                    start + np.flatnonzero(unique[start:end])[[0, -1]] + [0, 1]
                )
            article_mask[headlines[-1:].min(initial=first) : stop] = True
        return article_mask


def _first_occurrence_indices(hashes: np.ndarray) -> np.ndarray:
    """Return the first index of each distinct hash, in hash order. Avoids ``np.unique``'s slower stable sort."""
    order = np.argsort(hashes)
    return np.minimum.reduceat(order, find_runs(hashes[order])[0])


def _hash_prefixes(passages: np.ndarray, n_bits: int) -> np.ndarray:
    return passages & (-1 << max(64 - n_bits, 0))
