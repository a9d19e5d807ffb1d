import zlib
from collections import Counter

import pytest

from sparkbars.llm.queries import document_shards
from sparkbars.llm.sharding import ShardTree, descend, place_in_shards
from tests.llm.corpus import base, each_scale, no_docs, odd_docs, table


@each_scale
def test_shards_of_the_corpus(spark, scale):
    docs = {d["doc_id"]: (d["text"] or "").encode() for d in table(spark, scale, "documents")}
    found = document_shards(spark, base(scale)).collect()
    assert {row["doc_id"] for row in found} == set(docs) and len(found) == len(docs)
    slots = {}
    for row in found:
        text = docs[row["doc_id"]]
        assert (row["size"], row["text_crc32"], row["law"]) == (len(text) + 16, zlib.crc32(text), "key")
        assert row["grown_shard"] in (row["shard"], 40)
        slots.setdefault(row["shard"], []).append(row["slot"])
    assert set(slots) <= set(range(40))
    assert all(sorted(each) == list(range(len(each))) for each in slots.values())


def shards_of(spark, keys, *trees):
    """The shards of the first keys in each tree."""
    rows = spark.range(keys)
    for n, tree in enumerate(trees):
        rows = descend(rows, "id", tree, f"shard_{n}")
    return [tuple(row)[1:] for row in rows.collect()]


@pytest.mark.parametrize("shards", [1, 4, 15, 16, 17, 40])
def test_one_more_shard_takes_rows_only_into_itself(spark, shards):
    moved = [after for before, after in shards_of(spark, 3000, ShardTree(shards), ShardTree(shards).grown()) if before != after]
    assert set(moved) == {shards}
    assert abs(len(moved) - 3000 / (shards + 1)) < 5 * (3000 / (shards + 1)) ** 0.5


def test_weights_steer_rows_and_movement_stays_in_changed_subtrees(spark):
    # Two regions, shards 0-3 and 4-7, of two racks each; only the weight of shard 3 changes.
    light, heavy = ShardTree(8, 2, 2), ShardTree(8, 2, 2, (1, 1, 1, 3))
    rows = shards_of(spark, 20_000, light, heavy)
    for before, after in rows:
        if before == after:
            continue
        # Into the region; inside the region into the rack; inside the rack into the shard.
        assert after < 4
        assert before >= 4 or after in (2, 3)
        assert before not in (2, 3) or after == 3
    counts = Counter(after for _, after in rows)
    assert all(abs(counts[shard] / 20_000 - (3 if shard == 3 else 1) / 10) < 0.02 for shard in range(8))


def test_rows_descend_level_by_level(spark):
    flat, deep = ShardTree(8, 8, 1), ShardTree(8, 2, 2)
    rows = shards_of(spark, 4000, flat, deep, ShardTree(8, 2, 2, (1, 1, 1, 1, 0, 0, 0, 1)))
    assert sum(one == other for one, other, _ in rows) < 1200
    # Without weight, a whole rack and a single shard take nothing.
    assert {after for _, _, after in rows} == {0, 1, 2, 3, 7}


def test_odd_rows(spark):
    docs = odd_docs(spark)
    rows = place_in_shards(docs, ShardTree(3), slot_buckets=2).collect()
    assert len(rows) == docs.count()
    assert len({row["shard"] for row in rows if row["doc_id"] is None}) == 1
    for shard in range(3):
        slots = sorted(row["slot"] for row in rows if row["shard"] == shard)
        assert slots == list(range(len(slots)))
    assert place_in_shards(no_docs(spark), ShardTree(3)).count() == 0
