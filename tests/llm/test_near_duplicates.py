from pathlib import Path

import numpy as np

from sparkbars.llm.components import components
from sparkbars.llm.near_duplicates import near_duplicates, sketch
from sparkbars.llm.queries import document_near_duplicates
from sparkbars.session import checkpoint_dir
from tests.llm.corpus import base, each_scale, no_docs, odd_docs, table


def shingles(text):
    words = (text or "").encode().lower().split()
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def smallest_reachable(sets):
    """Component of every key by comparing all pairs."""
    root = {key: key for key in sets}

    def find(key):
        while root[key] != key:
            key = root[key]
        return key

    keys = sorted(sets)
    for i, a in enumerate(keys):
        for b in keys[i + 1:]:
            if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                one, other = sorted((find(a), find(b)))
                root[other] = one
    return {key: find(key) for key in sets}


@each_scale
def test_groups_of_the_corpus_equal_all_pairs(spark, scale):
    sets = {d["doc_id"]: shingles(d["text"]) for d in table(spark, scale, "documents")}
    expected = smallest_reachable(sets)
    found = document_near_duplicates(spark, base(scale)).collect()
    assert len(found) == len(sets)
    for row in found:
        assert (row["n_shingles"], row["component_id"]) == (len(sets[row["doc_id"]]), expected[row["doc_id"]])
        assert row["kept"] == (row["doc_id"] == row["component_id"])


def test_chain_and_group_of_edited_copies(spark):
    words = [f"w{i}" for i in range(400)]
    # Each text is similar to the next ones only, so the group holds together by its links.
    texts = [" ".join(words[i * 8:i * 8 + 100]) for i in range(30)]
    texts += [" ".join([*words[200:300], f"edit{i}"]) + " tail" for i in range(40)] + ["alone in this table of texts"]
    sets = {i: shingles(text) for i, text in enumerate(texts)}
    found = near_duplicates(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert {row["doc_id"]: row["component_id"] for row in found} == smallest_reachable(sets)


def test_odd_rows(spark):
    docs = odd_docs(spark)
    found = near_duplicates(docs).collect()
    assert len(found) == docs.count()
    wordless = [row for row in found if not row["n_shingles"]]
    assert len(wordless) == 4 and all(row["kept"] and row["component_id"] == row["doc_id"] for row in wordless)
    assert sum(row["kept"] for row in found if row["component_id"] == 3) == 1
    assert near_duplicates(no_docs(spark)).count() == 0


def test_sketches_agree_as_often_as_sets_do():
    numbers = np.random.default_rng(5).integers(0, 2**63, 1300).astype(np.uint64)
    for size in (1, 8, 1000):
        one, other = numbers[:size], numbers[size // 8:size + size // 8]
        share = len(np.intersect1d(one, other)) / len(np.union1d(one, other))
        agree = [(sketch(one ^ np.uint64(salt), 240) == sketch(other ^ np.uint64(salt), 240)).mean() for salt in range(20)]
        assert abs(np.mean(agree) - share) < 0.04


def test_components_of_a_path_and_a_star(spark):
    links = [(i, i + 1) for i in range(0, 40)] + [(100, i) for i in range(101, 120)] + [(60, 50), (50, 55)]
    found = {r["node"]: r["component"] for r in components(spark.createDataFrame(links, "a long, b long")).collect()}
    expected = dict.fromkeys(range(41), 0) | dict.fromkeys(range(100, 120), 100) | dict.fromkeys((50, 55, 60), 50)
    assert found == expected


def test_only_what_the_result_reads_stays_on_disk(spark):
    folder = Path(checkpoint_dir(spark).removeprefix("file:"))
    before = {*folder.iterdir()}
    found = near_duplicates(spark.read.parquet(f"{base('sf0.01')}/documents.parquet"))
    left = " ".join(path.name for path in folder.iterdir() if path not in before)
    assert "sketches" in left and not any(name in left for name in ("buckets", "candidate-sets", "open-members"))
    assert found.where("kept").count() > 0
