"""Ranked lexical search of evaluation items over all documents, with equal bags scored once.

A document takes part in a search only by how often it holds the items' terms, and by its
length.  Documents that agree in both are one bag: it is scored once, and its
documents follow in the order of their identifiers.

Items are taken in blocks of a bounded number of terms; only a block's terms are sent
to the tasks.  Each task scores its bags against every item of the block and
keeps the best of them, so no table of scored pairs is ever written.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sparkbars.llm.scratch import saved

BEST = 10
# Distinct terms of items, repeated over items, that are looked up at once.
BLOCK_TERMS = 2_000_000
_LAST_ID = 2**63 - 1
# Terms are runs of ASCII letters, ASCII digits and all letters beyond ASCII.
_TERM_BYTES = bytes(range(0x30, 0x3A)) + bytes(range(0x41, 0x5B)) + bytes(range(0x61, 0x7B)) + bytes(range(0x80, 0x100))
_AS_TERMS = bytes(b if b in _TERM_BYTES else 0x20 for b in range(256)).lower()


def terms(text: str | None) -> list[bytes]:
    """The terms of a text in order, in UTF-8, with A-Z as a-z; none for NULL."""
    return text.encode().translate(_AS_TERMS).split() if text else []


def _item_terms(items: DataFrame) -> DataFrame:
    """The block of each item and how often it holds each of its terms; items without terms are left out."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts = [Counter(terms(text)) for text in batch.column("text").to_pylist()]
            rows = [(i, term, n) for i, found in zip(batch.column("item").to_pylist(), counts) for term, n in found.items()]
            columns = list(zip(*rows)) or [[], [], []]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.binary(), pa.int64()))],
                                             names=["item", "term", "times"])

    return items.select("item", "text").mapInArrow(count, "item long, term binary, times long")


def _bags(docs: DataFrame, vocabulary: dict[bytes, int]) -> DataFrame:
    """Each document's number of terms and its bag: a sorted array of term number << 32 | occurrences."""
    def restrict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lengths, bags = [], []
            for text in batch.column("text"):
                words = terms(text.as_py())
                found = Counter(map(vocabulary.get, words))
                found.pop(None, None)
                lengths.append(len(words))
                bags.append(np.sort(np.fromiter((term << 32 | n for term, n in found.items()), np.int64, len(found))))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc"), pa.array(lengths, pa.int64()), pa.array(bags, pa.list_(pa.int64()))],
                names=["doc", "n", "bag"])

    doc = F.coalesce(F.col("doc_id").cast("long"), F.lit(_LAST_ID)).alias("doc")
    return docs.select(doc, "text").mapInArrow(restrict, "doc long, n long, bag array<long>")


def _classes(bags: DataFrame, n_docs: int, all_terms: int) -> DataFrame:
    """Documents with equal bags and length measures as one row, with the first of them.

    Equal ones meet by a hash of both, and stay together only if both are equal.  No
    result can hold more than the first ``BEST`` of them, as all score alike.
    """
    measure = F.expr(f"100 - 75 + (75 * n * {n_docs}L) div {max(all_terms, 1)}L").alias("measure")
    alike = bags.where(F.size("bag") > 0).select("doc", measure, "bag").withColumn("key", F.xxhash64("measure", "bag"))
    members = Window.partitionBy("key", "measure", "bag")
    first = alike.withColumn("place", F.row_number().over(members.orderBy("doc"))).where(F.col("place") <= BEST)
    return first.groupBy("key", "measure", "bag").agg(F.sort_array(F.collect_list("doc")).alias("docs")).drop("key")


def _best_classes(classes: DataFrame, weights: np.ndarray, postings: list[tuple[int, int, int]], items: np.ndarray) -> DataFrame:
    """For each item the best classes of each task: item, score, docs.

    ``postings`` holds (term, place in ``items``, times) for every term of every item.
    """
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best: list[list[tuple[int, int, list[int]]]] = [[] for _ in items]
        for batch in batches:
            bags, docs = batch.column("bag"), batch.column("docs")
            ends = bags.offsets.to_numpy() - bags.offsets[0].as_py()
            entries = bags.flatten().to_numpy()
            owner = np.repeat(np.arange(len(bags)), np.diff(ends))
            times = entries & 0xFFFFFFFF
            term = entries >> 32
            value = weights[term] * (1_000_000_000 * times // (1000 * times + 8 * batch.column("measure").to_numpy()[owner]))
            order = np.argsort(term, kind="stable")
            owner, value = owner[order], value[order]
            starts = np.searchsorted(term[order], np.arange(len(weights) + 1))
            scores = np.zeros(len(bags), dtype=np.int64)
            firsts = np.fromiter((ids[0].as_py() for ids in docs), np.int64, len(docs))
            for place, needed in by_item:
                scores[:] = 0
                for number, repeats in needed:
                    found = slice(starts[number], starts[number + 1])
                    scores[owner[found]] += repeats * value[found]  # a class holds a term once
                least = np.partition(scores, -BEST)[-BEST] if len(scores) > BEST else 1
                if len(best[place]) == BEST:
                    least = max(least, -best[place][-1][0])
                good = np.flatnonzero(scores >= max(least, 1))
                good = good[np.lexsort((firsts[good], -scores[good]))][:BEST]
                merged = best[place] + [(-int(scores[g]), int(firsts[g]), docs[int(g)].as_py()) for g in good]
                best[place] = sorted(merged, key=lambda row: row[:2])[:BEST]
        rows = [(int(items[place]), -row[0], row[2]) for place, kept in enumerate(best) for row in kept]
        columns = list(zip(*rows)) or [[], [], []]
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int64(), pa.list_(pa.int64())))],
                                         names=["item", "score", "docs"])

    needs: dict[int, list[tuple[int, int]]] = {}
    for term, place, repeats in postings:
        needs.setdefault(place, []).append((term, repeats))
    by_item = sorted(needs.items())
    return classes.select("measure", "bag", "docs").mapInArrow(score, "item long, score long, docs array<long>")


def _search_block(docs: DataFrame, rows: list) -> DataFrame:
    """Best documents for one block of items, given as (item, term, times)."""
    spark = docs.sparkSession
    vocabulary = {term: number for number, term in enumerate(sorted({bytes(row["term"]) for row in rows}))}
    items = np.array(sorted({row["item"] for row in rows}), dtype=np.int64)
    place = {int(item): i for i, item in enumerate(items)}
    bags = saved(_bags(docs, vocabulary), "bags")
    n_docs, all_terms = bags.where("n > 0").agg(F.count("*"), F.coalesce(F.sum("n"), F.lit(0))).first()
    holding = bags.select(F.explode("bag").alias("entry")).groupBy(F.shiftright("entry", 32).alias("term")).count()
    weights = np.zeros(len(vocabulary), dtype=np.int64)
    for term, df in holding.toLocalIterator():
        weights[term] = math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df + 1)))
    postings = [(vocabulary[bytes(row["term"])], place[row["item"]], row["times"]) for row in rows]
    best = _best_classes(_classes(bags, n_docs, all_terms), weights, postings, items)
    in_order = Window.partitionBy("item").orderBy(F.desc("score"), "doc")
    ranked = best.select("item", "score", F.explode("docs").alias("doc")).withColumn("rank", F.row_number().over(in_order))
    return ranked.where(F.col("rank") <= BEST)


def search(items: DataFrame, docs: DataFrame) -> DataFrame:
    """The ``BEST`` highest-scoring documents (doc_id, text) for each of ``items`` (item_id, text).

    Returns item_id, rank, doc_id and score; equal scores rank by ascending doc_id, a missing
    doc_id last.  Only scores above 0 count, so an item or a document without terms, or
    with NULL text, is in no result, and an empty table gives none.  Rows that repeat
    are searched and found separately.  Other columns are ignored.
    """
    numbered = saved(items.select("item_id", "text").withColumn("item", F.monotonically_increasing_id()), "items")
    asked = saved(_item_terms(numbered), "item-terms")
    blocks = asked.count() // BLOCK_TERMS + 1
    block = F.pmod(F.xxhash64("item"), F.lit(blocks))
    found = [_search_block(docs, rows) for b in range(blocks) if (rows := asked.where(block == b).collect())]
    if not found:
        found = [docs.sparkSession.createDataFrame([], "item long, score long, doc long, rank int")]
    doc_id = F.when(F.col("doc") != _LAST_ID, F.col("doc")).alias("doc_id")
    return reduce(DataFrame.unionByName, found).join(numbered, "item").select("item_id", "rank", doc_id, "score")
