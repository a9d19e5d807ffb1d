import hashlib
import re
from collections import defaultdict

from sparkbars.llm.exact_dedup import exact_duplicates, merge_runs
from sparkbars.llm.queries import document_exact_duplicates
from tests.llm.corpus import ODD_TEXTS, base, each_scale, no_docs, odd_docs, table


def normal(text):
    return re.sub("[ \t-\r]+", " ", text or "")


@each_scale
def test_groups_of_the_corpus(spark, scale):
    groups = defaultdict(list)
    docs = {d["doc_id"]: normal(d["text"]) for d in table(spark, scale, "documents")}
    for doc_id, text in docs.items():
        groups[text].append(doc_id)
    found = document_exact_duplicates(spark, base(scale)).collect()
    assert len(found) == len(docs)
    for row in found:
        group = groups[docs[row["doc_id"]]]
        sha = hashlib.sha256(docs[row["doc_id"]].encode()).hexdigest()
        assert (row["keep_id"], row["group_size"], row["text_sha256"]) == (min(group), len(group), sha)
        assert row["kept"] == (row["doc_id"] == min(group))


def test_odd_rows_keep_one_of_each_text(spark):
    docs = odd_docs(spark)
    found = exact_duplicates(docs).collect()
    assert len(found) == docs.count()
    kept = [row for row in found if row["kept"]]
    assert len(kept) == len({normal(text) for text in ODD_TEXTS}) + 1
    assert len({row["text_sha256"] for row in kept}) == len(kept)
    assert exact_duplicates(no_docs(spark)).count() == 0


def test_merging_in_many_rounds_gives_the_same_groups(spark):
    entries = spark.range(400).selectExpr(
        "cast(id % 37 as int) run", "cast(id % 11 as string) digest", "id % 11 check", "id keep_order", "id keep_id",
        "id keep_row", "1L group_size")
    for fan_in in (2, 16, 64):
        rows = {r["digest"]: (r["keep_id"], r["keep_row"], r["group_size"]) for r in merge_runs(entries, 37, fan_in).collect()}
        assert rows == {str(i): (i, i, len(range(i, 400, 11))) for i in range(11)}
