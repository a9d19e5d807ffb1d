"""Benchmark passages inside training texts, found by greedy string tiling.

Every five successive words of a test item are a seed.  A document that shares
seeds with an item is tiled: the longest common run of words that no tile
covers yet becomes a tile, again and again, until no run of five words is left.
Tiles may lie anywhere in the document, so a passage is caught after its parts
were reordered or spread out.  Running hashes of five words find the seeds.
"""

from __future__ import annotations

from collections import defaultdict, deque
from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparkbars.llm.scratch import saved
from sparkbars.llm.words import window_hashes

LEAST_RUN = 5
LEAST_COVERAGE = 0.6
# Test items are compared in blocks of at most this many characters, so no task holds them all.
BLOCK_CHARACTERS = 16_000_000

FOUND = "doc_id long, item_id long, coverage double, tiled_words int, item_words int, tiles array<struct<doc: int, item: int, words: int>>"
# An odd number and its inverse modulo 2**64.
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 2**64)
_LOWER = bytes.maketrans(bytes(range(65, 91)), bytes(range(97, 123)))
_PUNCTUATION = bytes(code for code in range(33, 127) if not chr(code).isalnum())


def plain_words(text: str) -> np.ndarray:
    """Hashes of a text's words without ASCII punctuation; A-Z count as a-z."""
    words = text.encode().translate(_LOWER, _PUNCTUATION).split()
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words), dtype=np.uint64, count=len(words))


class RunHashes:
    """Hashes of a text's runs of successive words, for any length of run, by Karp and Rabin's running sums."""

    def __init__(self, words: np.ndarray):
        powers = np.cumprod(np.full(len(words), _BASE, dtype=np.uint64))
        self.sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(words * powers, dtype=np.uint64)])
        self.back = np.cumprod(np.full(len(words), _INVERSE, dtype=np.uint64))

    def of(self, length: int) -> np.ndarray:
        sums = self.sums[length:] - self.sums[:-length]
        return sums * self.back[:len(sums)]


def greedy_tiles(doc: np.ndarray, item: np.ndarray) -> list[tuple[int, int, int]]:
    """Non-overlapping common runs of two texts, longest first, as (document word, item word, number of words).

    Texts are arrays of word hashes.  A text with a common run of some length
    has common runs of all shorter ones, so halving finds the longest that is
    still free.  All runs of that length are marked before the next search, so
    repeated words cost no more than others.
    """
    if min(len(doc), len(item)) < LEAST_RUN:
        return []
    hashes = RunHashes(doc), RunHashes(item)
    seeds = [each.of(LEAST_RUN) for each in hashes]
    # No tile can lie outside the seeds that both texts have.
    free = [_covered(np.isin(seeds[0], seeds[1])), _covered(np.isin(seeds[1], seeds[0]))]

    def free_runs(text: int, length: int) -> tuple[np.ndarray, np.ndarray]:
        taken = np.concatenate([[0], np.cumsum(~free[text])])
        starts = np.flatnonzero(taken[length:] == taken[:-length])
        return starts, hashes[text].of(length)[starts]

    tiles, longest = [], min(len(doc), len(item))
    while True:
        least = LEAST_RUN - 1
        while least < longest:
            length = (least + longest + 1) // 2
            if np.isin(free_runs(1, length)[1], free_runs(0, length)[1]).any():
                least = length
            else:
                longest = length - 1
        if longest < LEAST_RUN:
            return tiles
        places = defaultdict(deque)
        for start, run in zip(*map(np.ndarray.tolist, free_runs(0, longest)), strict=True):
            places[run].append(start)
        for start, run in zip(*map(np.ndarray.tolist, free_runs(1, longest)), strict=True):
            waiting = places.get(run)
            # Tiles of this length that overlap a run of the same length cover one of its ends.
            while waiting and not (free[0][waiting[0]] and free[0][waiting[0] + longest - 1]):
                waiting.popleft()
            if waiting and free[1][start]:
                tiles.append((waiting[0], start, longest))
                free[0][waiting[0]:waiting[0] + longest] = free[1][start:start + longest] = False
        longest -= 1


def _covered(seeds: np.ndarray) -> np.ndarray:
    """Which words the marked ones of a text's seeds cover."""
    words = np.zeros(len(seeds) + LEAST_RUN - 1, dtype=bool)
    for offset in range(LEAST_RUN):
        words[offset:offset + len(seeds)] |= seeds
    return words


class TestItems:
    """A block of test items with an index of their seeds."""

    __test__ = False

    def __init__(self, items: list[tuple[int, str]]):
        self.words = [plain_words(text) for _, text in items]
        self.ids = [item_id for item_id, _ in items]
        long = [n for n, each in enumerate(self.words) if len(each) >= LEAST_RUN]
        hashes = [window_hashes(self.words[n], LEAST_RUN) for n in long]
        seeds = np.concatenate([*hashes, np.empty(0, np.uint64)])
        order = np.argsort(seeds, kind="stable")
        self.seeds = seeds[order]
        self.item = np.repeat(np.array(long, dtype=np.int64), [len(h) for h in hashes])[order]
        self.place = np.concatenate([*map(np.arange, map(len, hashes)), np.empty(0, np.int64)]).astype(np.int64)[order]

    def tile(self, text: str) -> Iterator[tuple[int, list[tuple[int, int, int]]]]:
        """Items that seeds of a text cover well enough, and their tiles."""
        words = plain_words(text)
        if len(words) < LEAST_RUN or not len(self.seeds):
            return
        seeds = np.unique(window_hashes(words, LEAST_RUN))
        first, last = np.searchsorted(self.seeds, seeds), np.searchsorted(self.seeds, seeds, side="right")
        shared = defaultdict(list)
        for hit in np.flatnonzero(first < last).tolist():
            for entry in range(first[hit], last[hit]):
                shared[int(self.item[entry])].append(self.place[entry])
        for item, places in shared.items():
            marked = np.zeros(len(self.words[item]) - LEAST_RUN + 1, dtype=bool)
            marked[places] = True
            if _covered(marked).sum() >= LEAST_COVERAGE * len(self.words[item]):
                yield item, greedy_tiles(words, self.words[item])


def blocks(benchmark: DataFrame) -> Iterator[list[tuple[int, str]]]:
    """Test items (item_id, text) in blocks that each fit a broadcast, read one partition at a time."""
    block, size = [], 0
    for item_id, text in benchmark.select("item_id", "text").where("text is not null").toLocalIterator():
        if block and size + len(text) > BLOCK_CHARACTERS:
            yield block
            block, size = [], 0
        block.append((item_id, text))
        size += len(text)
    if block:
        yield block


def contaminated(docs: DataFrame, benchmark: DataFrame, carry: tuple[str, ...] = ()) -> DataFrame:
    """Pairs of a document and a test item most of whose words the document's tiles cover.

    ``docs`` has doc_id and text, ``benchmark`` item_id and text.  Returns the
    columns of ``FOUND`` and ``carry`` (integers), one row per pair with at least
    60 % of the item's words tiled.  Items under five words, and NULL or empty texts on
    either side, match nothing.  Repeated rows are reported each; other columns
    are ignored.
    """
    spark = docs.sparkSession
    texts = docs.select("doc_id", "text", *carry).where("text is not null")
    schema = FOUND + "".join(f", {name} long" for name in carry)
    names = [column.split()[0] for column in FOUND.replace("doc: int, item: int, words: int", "").split(", ")] + [*carry]
    found = None
    for block in blocks(benchmark):
        shared = spark.sparkContext.broadcast(TestItems(block))

        def search(batches: Iterator[pd.DataFrame], shared=shared) -> Iterator[pd.DataFrame]:
            items = shared.value
            for rows in batches:
                pairs = []
                for doc_id, text, *carried in rows.itertuples(index=False):
                    for item, tiles in items.tile(text):
                        tiled, words = sum(n for _, _, n in tiles), len(items.words[item])
                        if tiled >= LEAST_COVERAGE * words:
                            spans = [{"doc": d, "item": i, "words": n} for d, i, n in tiles]
                            pairs.append((doc_id, items.ids[item], tiled / words, tiled, words, spans, *carried))
                found = pd.DataFrame(pairs, columns=names)
                yield found.astype({"doc_id": "Int64", "item_id": "Int64"})

        part = saved(texts.mapInPandas(search, schema), "contaminated")
        found = part if found is None else found.union(part)
    # Only written tables have a known size, by which a join can tell that the pairs are few.
    return spark.createDataFrame([], schema) if found is None else found
