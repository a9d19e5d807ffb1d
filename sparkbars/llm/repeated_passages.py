"""Removal of long passages that occur more than once, by prefix doubling over chosen positions.

Ranking every byte position would shuffle many times the corpus.  Positions are chosen
by content instead: in every window of ``WINDOW`` positions, the one whose next bytes have the
smallest hash.  Equal passages choose equal positions, so each string of
``LENGTH`` bytes is decided at the first position that it chooses; a position serves the
run of strings for which it is the first.

A position's rank stands for the text up to the next position.  Spark groups positions by
rank and drops the unique ones, then ranks pairs of ranks at growing offsets,
until they cover as much as every repeated string is sure to hold.  Positions left
are compared over the full length of their strings: first a whole run of strings at once, then,
only where runs differ, parts of them and single strings.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, StructType

from sparkbars.llm.scratch import saved

LENGTH = 400
WINDOW, GRAM = 128, 16
# Positions that every string holds behind the first one it chooses: they are at most WINDOW apart, in its whole windows.
SURE = (LENGTH - WINDOW - GRAM + 1) // WINDOW
# Strings that are compared at once where runs differ.
PART = 16
# Window starts of a text that are worked on at once.
_STEP = 1 << 20
_ODD = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xD6E8FEB86659FD93)
_HIGH, _LOW = np.uint64(0xFFFFFFFF00000000), np.uint64(0xFFFFFFFF)


def chosen_positions(data: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Chosen positions of a text in order, and the first window start that each serves."""
    starts = len(data) - WINDOW - GRAM + 2
    places, firsts = [], []
    for begin in range(0, starts, _STEP):
        count = min(_STEP, starts - begin) + WINDOW - 1
        words = np.ndarray((count + GRAM - 8,), dtype="<u8", buffer=data, offset=begin, strides=(1,))
        keys = (words[:count] * _ODD[0] + words[GRAM - 8:]) * _ODD[1]
        keys = (keys ^ (keys >> np.uint64(29))) * _ODD[0]
        keys = (keys & _HIGH) | np.arange(count, dtype=np.uint64)
        for shift in (1 << i for i in range(WINDOW.bit_length() - 1)):
            keys = np.minimum(keys[:-shift], keys[shift:])
        at = (keys & _LOW).astype(np.int64) + begin
        new = np.flatnonzero(np.concatenate([[not places or places[-1][-1] != at[0]], at[1:] != at[:-1]]))
        if len(new):
            places.append(at[new])
            firsts.append(new + begin)
    return np.concatenate(places), np.concatenate(firsts)


def _hashed(text: memoryview, kind: int = 0) -> int:
    return xxhash.xxh3_64_intdigest(text, kind) - (1 << 63)


def _runs(data: bytes) -> list[dict]:
    """Each chosen position (at) with its rank, and the run of strings that it serves: start, number and hash."""
    if len(data) < LENGTH:
        return []
    places, firsts = chosen_positions(data)
    ends = np.minimum(np.append(firsts[1:], len(data)), len(data) - LENGTH + 1)
    counts = np.maximum(ends - firsts, 0).tolist()
    places, firsts, view = places.tolist(), firsts.tolist(), memoryview(data)
    return [{"rank": _hashed(view[place: following + GRAM]), "at": place, "start": start, "n": n,
             "strings": _hashed(view[start: start + n - 1 + LENGTH]) if n else 0}
            for place, following, start, n in zip(places, places[1:], firsts, counts)]


def _parts(data: memoryview, at: int, start: int, n: int, width: int) -> Iterator[dict]:
    """A run cut by the distance to its position; rank: the text that all strings of such a part hold."""
    for part in range((at - start - n + 1) // width, (at - start) // width + 1):
        first, last = at - part * width - width + 1, at - part * width
        low, high = max(first, start), min(last, start + n - 1)
        yield {"rank": _hashed(data[last: first + LENGTH], part + WINDOW), "at": at, "start": low, "n": high - low + 1,
               "strings": _hashed(data[low: high + LENGTH])}


_RUN = StructType().add("rank", "long").add("at", "long").add("start", "long").add("n", "long").add("strings", "long")


def _positions(docs: DataFrame) -> DataFrame:
    """Chosen positions of every text, one row a text, as a written table."""
    run = pa.struct([(field.name, pa.int64()) for field in _RUN])

    def choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in range(0, len(batch), 256):
                rows = batch.slice(part, 256)
                runs = pa.array([_runs(text.as_py().encode()) for text in rows.column("text")], pa.list_(run))
                yield pa.RecordBatch.from_arrays([rows.column("text_key"), runs], names=["text_key", "runs"])

    texts = docs.where(F.octet_length("text") >= LENGTH).select("text_key", "text")
    found = texts.mapInArrow(choose, StructType().add("text_key", "string").add("runs", ArrayType(_RUN)))
    return saved(found.withColumn("row", F.monotonically_increasing_id()), "positions")


def _recurring(ranked: DataFrame) -> DataFrame:
    """Positions whose rank another position has as well."""
    # Written out, so that a rank that very many positions have is split in the join.
    common = saved(ranked.groupBy("rank").count().where("count > 1").select("rank"), "common-ranks")
    return ranked.join(common, "rank", "left_semi")


def _doubled(positions: DataFrame) -> DataFrame:
    """Positions that may start a repeated string, ranked by the text of ``SURE`` positions from there on."""
    ranked = positions.select("row", F.posexplode("runs").alias("place", "run")).select("row", "place", "run.*")
    ranked = saved(_recurring(ranked), "ranks")
    covered = 1
    while covered < SURE:
        offset = min(covered, SURE - covered)
        there = Window.partitionBy("row").orderBy("place").rangeBetween(offset, offset)
        pairs = ranked.withColumn("next", F.first("rank").over(there)).where("next is not null")
        ranked = saved(_recurring(pairs.withColumn("rank", F.xxhash64("rank", "next")).drop("next")), "ranks")
        covered += offset
    return ranked.where("n > 0")


def _split(texts: DataFrame, runs: DataFrame, width: int) -> DataFrame:
    """Runs (row, at, start, n) cut into parts of ``width`` strings, with their ranks and hashes."""
    @F.pandas_udf(ArrayType(_RUN))
    def parts(texts: pd.Series, runs: pd.Series) -> pd.Series:
        return pd.Series([[part for run in found for part in _parts(memoryview(text.encode()), *run.values(), width)]
                          for text, found in zip(texts, runs)])

    by_text = runs.groupBy("row").agg(F.collect_list(F.struct("at", "start", "n")).alias("runs"))
    return saved(texts.join(by_text, "row").select("row", F.inline(parts("text", "runs"))), "parts")


def _repeated_starts(docs: DataFrame, positions: DataFrame) -> DataFrame:
    """Runs of starts (row, start, n) of all strings that start anywhere else as well.

    A run whose strings all recur is settled at once.  Where runs of one rank differ, some of
    their strings may still be equal: one of each kind is cut into parts, and those into single strings.
    """
    runs, texts, settled = _doubled(positions), None, []
    for width in (PART, 1, 0):
        kinds = saved(runs.groupBy("rank", "strings").agg(
            F.count(F.lit(1)).alias("times"), F.min(F.struct("row", "at", "start", "n")).alias("one")), "kinds")
        again = kinds.where("times > 1").select("rank", "strings")
        settled.append(runs.join(again, ["rank", "strings"], "left_semi").select("row", "start", "n"))
        if not width:
            break
        mixed = kinds.groupBy("rank").count().where("count > 1").select("rank")
        apart = saved(kinds.join(mixed, "rank", "left_semi").select("one.*"), "open-runs")
        if texts is None:
            wanted = saved(positions.join(apart.select("row").distinct(), "row", "left_semi").select("row", "text_key"), "open-keys")
            texts = saved(docs.join(wanted, "text_key").select("row", "text").dropDuplicates(["row"]), "open-texts")
        runs = _split(texts, apart, width)
    return reduce(DataFrame.union, settled)


def _joined_spans(starts: DataFrame) -> DataFrame:
    """The maximal runs of bytes of each text that the strings at ``starts`` cover, in order."""
    spans = starts.select("row", "start", (F.col("start") + F.col("n") - 1 + LENGTH).alias("end"))
    in_order = Window.partitionBy("row").orderBy("start", "end")
    opens = F.coalesce(F.col("start") > F.max("end").over(in_order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(True))
    numbered = spans.withColumn("opens", opens.cast("long")).withColumn("span", F.sum("opens").over(in_order))
    joined = numbered.groupBy("row", "span").agg(F.min("start").alias("start"), F.max("end").alias("end"))
    return joined.groupBy("row").agg(F.sort_array(F.collect_list(F.struct("start", "end"))).alias("spans"))


@F.pandas_udf(BinaryType())
def _without(texts: pd.Series, spans: pd.Series) -> pd.Series:
    """The bytes of each text outside its spans."""
    def rest(text: str, removed) -> bytes:
        data, left, at = text.encode(), [], 0
        for span in removed if removed is not None else ():
            left.append(data[at: span["start"]])
            at = span["end"]
        return b"".join([*left, data[at:]])

    return pd.Series([rest(*row) for row in zip(texts, spans)])


def drop_repeated_passages(docs: DataFrame) -> DataFrame:
    """Texts of ``docs`` (doc_id, text) without the passages of ``LENGTH`` bytes or more that occur more than once.

    Every byte covered by a string of ``LENGTH`` bytes (UTF-8) that also starts anywhere else, in the
    same text or another, is removed, in all places.  Returns, for each row, doc_id, n_bytes, removed
    (start and end of each maximal run of removed bytes) and kept (the other bytes, which
    need not be valid UTF-8).  NULL counts as empty; repeated rows are copies of each other;
    other columns are left out.
    """
    text = F.coalesce(docs["text"], F.lit(""))
    keyed = docs.select("doc_id", text.alias("text"), F.md5(text.cast("binary")).alias("text_key"))
    positions = _positions(keyed)
    # Copies of a text have equal spans; those of the first one serve all.
    firsts = saved(positions.groupBy("text_key").agg(F.min("row").alias("row")), "first-copies")
    starts = _repeated_starts(keyed, positions).join(firsts.select("row"), "row", "left_semi")
    spans = saved(_joined_spans(starts).join(firsts, "row").drop("row"), "spans")
    found = keyed.join(spans, "text_key", "left")
    none = F.array().cast(spans.schema["spans"].dataType)
    return found.select("doc_id", F.octet_length("text").cast("long").alias("n_bytes"),
                        F.coalesce("spans", none).alias("removed"), _without("text", "spans").alias("kept"))
