"""Near-duplicate texts by fast similarity sketching, banding and exact verification.

A sketch has a fixed number of coordinates.  In each round every shingle is
hashed into one coordinate and leaves its round and hash value there, where
the smallest stays; a second series of rounds puts every shingle into one
given coordinate, so that all of them are filled whatever the set's size.  Two
sets agree in a coordinate with the probability of their Jaccard similarity.
Coordinates are grouped into bands; sets that agree in a whole band are
candidates, and a link is made only where the full sets confirm it.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StructType

from sparkbars.llm.components import components
from sparkbars.llm.scratch import passing, saved
from sparkbars.llm.words import mixed, window_hashes, word_hashes

SHINGLE_WORDS = 5
# Two texts link when 100 * common shingles >= LEAST_SHARE * shingles of either.
LEAST_SHARE = 75
# A pair at exactly 0.75 shares none of 48 bands of 5 coordinates with a chance of 2 in a million.
BANDS, BAND_WIDTH = 48, 5

_SEEDS = mixed(np.arange(1, 2 * BANDS * BAND_WIDTH + 1, dtype=np.uint64))
_VALUE_BITS = np.uint64(48)


def shingle_set(text: str) -> np.ndarray:
    """Sorted hashes of the distinct shingles of a text."""
    found = np.sort(window_hashes(word_hashes(text), SHINGLE_WORDS))
    return found[np.concatenate([[True], found[1:] != found[:-1]])] if len(found) else found


def sketch(shingles: np.ndarray, size: int) -> np.ndarray:
    """The ``size`` coordinates of a non-empty shingle set.

    Rounds are hashed several at a time: later rounds never replace what an
    earlier one left, so going past the round that fills the sketch is harmless.
    """
    filled = np.full(size, np.iinfo(np.uint64).max, dtype=np.uint64)
    at_once = max(1, 6 * size // len(shingles))
    for first in range(0, 2 * size, at_once):
        rounds = np.arange(first, min(first + at_once, 2 * size))
        drawn = mixed(shingles[None, :] ^ _SEEDS[rounds][:, None])
        values = (rounds.astype(np.uint64)[:, None] << _VALUE_BITS) | (drawn >> np.uint64(16))
        free = (drawn & np.uint64(0xFFFF)) * np.uint64(size) >> np.uint64(16)
        given = (rounds - size).astype(np.uint64)[:, None]
        places = np.where(rounds[:, None] < size, free, given)
        np.minimum.at(filled, places.ravel().astype(np.intp), values.ravel())
        if filled.max() < np.iinfo(np.uint64).max:
            break
    return filled


def band_keys(shingles: np.ndarray) -> np.ndarray:
    """One signed 64-bit key per band; the key also tells which band it is."""
    bands = sketch(shingles, BANDS * BAND_WIDTH).reshape(BANDS, BAND_WIDTH)
    keys = np.arange(BANDS, dtype=np.uint64)
    for column in bands.T:
        keys = mixed(keys ^ column) + np.uint64(1)
    return keys.view(np.int64)


@F.pandas_udf(StructType().add("n_shingles", "long").add("set_key", "string").add("bands", ArrayType(LongType())))
def _sketched(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
    for texts in batches:
        sets = [shingle_set(text) for text in texts]
        yield pd.DataFrame({
            "n_shingles": [len(s) for s in sets],
            "set_key": [xxhash.xxh3_128_hexdigest(s.tobytes()) for s in sets],
            "bands": [band_keys(s) if len(s) else [] for s in sets],
        })


@F.pandas_udf(ArrayType(LongType()))
def _shingles(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
    for texts in batches:
        yield pd.Series([shingle_set(text).view(np.int64) for text in texts])


def verified(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """The ``pairs`` (a, b) whose full shingle ``sets`` (node, shingles) are similar enough."""
    left = sets.select(F.col("node").alias("a"), F.col("shingles").alias("left"))
    right = sets.select(F.col("node").alias("b"), F.col("shingles").alias("right"))
    return pairs.join(left, "a").join(right, "b").where(_similar("left", "right")).select("a", "b")


def near_duplicates(docs: DataFrame, carry: tuple[str, ...] = ()) -> DataFrame:
    """One row per row of ``docs`` (doc_id, text) with its group of near-duplicate texts.

    Returns doc_id, n_shingles, component_id (smallest doc_id that links reach),
    kept and the ``carry`` columns.  Exactly one row of a group is kept, also when
    rows or identifiers repeat.  Texts without words, and NULL, are linked with
    nothing and kept.  A text of fewer than five words has one shingle, its whole
    sequence.

    Rows with equal shingle sets are one node from the start.  In each bucket
    of a band, all nodes are first compared with one leader, drawn by node, so that the
    buckets of a large group mostly share theirs and the group is soon one component.  Only nodes
    that this leaves in different components, and whose sizes allow a link, are
    compared with each other, inside the join, which returns links and no other
    pairs.
    """
    text = F.coalesce(docs["text"], F.lit(""))
    rows = saved(
        docs.select("doc_id", *carry, F.md5(text).alias("text_key"), _sketched(text).alias("s"))
        .select("doc_id", *carry, "text_key", "s.*").withColumn("row", F.monotonically_increasing_id()),
        "sketches",
    )
    order = F.coalesce(F.col("doc_id").cast("long"), F.lit(2**63 - 1))
    nodes = saved(
        rows.where("n_shingles > 0").groupBy("set_key")
        .agg(F.min("row").alias("node"), F.min("doc_id").alias("first_id"), F.min_by("row", order).alias("first_row"),
             F.min(order).alias("first_order")),
        "shingle-sets",
    )
    with passing(docs.sparkSession) as save:
        buckets = save(
            rows.join(nodes.select(F.col("node").alias("row")), "row", "left_semi")
            .select(F.col("row").alias("node"), "n_shingles", F.explode("bands").alias("bucket"))
            .transform(_shared_buckets),
            "buckets",
        )
        wanted = buckets.select(F.col("node").alias("row")).distinct()
        texts = rows.join(wanted, "row", "left_semi").select(F.col("row").alias("node"), "text_key")
        sets = save(
            docs.select(F.md5(text).alias("text_key"), text.alias("text"))
            .join(texts.select("text_key").distinct(), "text_key", "left_semi").dropDuplicates(["text_key"])
            .select("text_key", _shingles("text").alias("shingles")).join(texts, "text_key").select("node", "shingles"),
            "candidate-sets",
        )

        leaders = buckets.where("node != leader").where(_sizes_allow("n_shingles", "leader_shingles")).select(
            F.least("node", "leader").alias("a"), F.greatest("node", "leader").alias("b")).distinct()
        links = save(verified(leaders, sets), "leader-links")
        labels = components(links)
        late = save(_late_links(buckets, labels, sets, save), "late-links")
        if not late.isEmpty():
            labels = components(links.union(late))

        groups = nodes.join(labels, "node", "left").withColumn("component", F.coalesce("component", "node"))
        firsts = groups.groupBy("component").agg(F.min("first_id").alias("component_id"),
                                                 F.min_by("first_row", "first_order").alias("kept_row"))
        found = saved(groups.join(firsts, "component").select("set_key", "component_id", "kept_row"), "groups")
    return rows.join(found, "set_key", "left").select(
        "doc_id", "n_shingles",
        F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("doc_id")).alias("component_id"),
        (F.coalesce("kept_row", "row") == F.col("row")).alias("kept"), *carry,
    )


def _similar(one: str, other: str) -> Column:
    """Whether two shingle arrays share enough."""
    common = F.size(F.array_intersect(one, other))
    return 100 * common >= LEAST_SHARE * (F.size(one) + F.size(other) - common)


def _sizes_allow(one: str, other: str) -> Column:
    """Sets this different in size cannot be similar enough."""
    return 100 * F.least(one, other) >= LEAST_SHARE * F.greatest(one, other)


def _shared_buckets(members: DataFrame) -> DataFrame:
    """Members of buckets that hold at least two nodes, each with the bucket's leader."""
    draw = F.xxhash64("node")
    shared = members.groupBy("bucket").agg(
        F.min_by("node", draw).alias("leader"), F.min_by("n_shingles", draw).alias("leader_shingles"),
        F.count(F.lit(1)).alias("n")).where("n > 1").drop("n")
    return members.join(shared, "bucket")


def _late_links(buckets: DataFrame, labels: DataFrame, sets: DataFrame, save: Callable[[DataFrame, str], DataFrame]) -> DataFrame:
    """Links between nodes that share a bucket but no component yet; the bucket's leader is already compared."""
    members = (buckets.join(labels, "node", "left")
               .select("bucket", "node", "leader", "n_shingles", F.coalesce("component", "node").alias("component")))
    undecided = members.groupBy("bucket").agg(F.min("component").alias("low"), F.max("component").alias("high"))
    members = save(members.join(undecided.where("low < high").select("bucket"), "bucket", "left_semi")
                   .where("node != leader").join(sets, "node"), "open-members")
    one, other = members.alias("one"), members.alias("other")
    undecided_pair = (F.col("one.bucket") == F.col("other.bucket")) & F.expr("one.component < other.component")
    return one.join(other, undecided_pair & _sizes_allow("one.n_shingles", "other.n_shingles")
                    & _similar("one.shingles", "other.shingles")).select(
        F.least("one.node", "other.node").alias("a"), F.greatest("one.node", "other.node").alias("b")).distinct()
