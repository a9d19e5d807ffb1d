import hashlib
import re

from sparkbars.llm.ledger import ContentLedger
from sparkbars.llm.queries import document_secrets
from sparkbars.llm.scratch import scratch_path
from sparkbars.llm.secrets import FOUND, RULES, find_secrets, rule_version, span_list
from tests.llm.corpus import base, each_scale, no_docs, odd_docs, table

ASSIGN = re.compile(
    r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII)


def spans_of(text):
    found = [(m.start(), 0, m.end()) for m in ASSIGN.finditer(text) if len(m[2]) >= 6]
    found += [(m.start(), 1, m.end()) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 20]
    found += [(m.start(), 2, m.end()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 24]
    return sorted(found)


def listed(spans):
    return ",".join(f"{RULES[rule].kind}:{start}:{end}" for start, rule, end in spans)


@each_scale
def test_secrets_of_the_corpus(spark, scale):
    docs = {d["doc_id"]: d["text"] or "" for d in table(spark, scale, "documents")}
    found = document_secrets(spark, base(scale)).collect()
    assert len(found) == len(docs) and any(row["spans"] for row in found)
    for row in found:
        spans = spans_of(docs[row["doc_id"]])
        assert row["spans"] == listed(spans)
        assert row["base_sha256"] == hashlib.sha256(listed(spans).encode()).hexdigest()
        assert [row["n_assign"], row["n_access"], row["n_hex"]] == [sum(r == k for _, r, _ in spans) for k in range(3)]


def test_made_up_credentials(spark):
    # All of these strings are made up for the test.
    texts = ["😀 token: abcdef", "secret=token: abcdefgh", "PassWord = 'a.b-c_d' api_key=123456token=zzzzzzz", "token=abc",
             "AKIA" + "Q7" * 8, "AKIAAKIA" + "B" * 15, "f" * 23 + " " + "0a" * 12 + "g" + "e" * 30, "apikey:" + "a" * 40,
             "token token=\x00abcdef", "secret:''abcdef secret\n=abcdef", None, "Key=1; " * 3000 + "token=" + "c0" * 20]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = find_secrets(docs, scratch_path(spark, "ledger")).select("doc_id", span_list("found").alias("spans")).collect()
    assert {r["doc_id"]: r["spans"] for r in found} == {i: listed(spans_of(t or "")) for i, t in enumerate(texts)}


def test_many_matches_in_one_text(spark):
    # Made up for the test: more matches than are placed together, with other text between them.
    text = "".join(f"é{'-' * (n % 7)} token={n:06d}{'x' * (n % 5)} " for n in range(40_000)) + "token=abc"
    docs = spark.createDataFrame([(1, text)], "doc_id long, text string")
    found = find_secrets(docs, scratch_path(spark, "ledger")).select(span_list("found").alias("spans")).first()
    assert found["spans"] == listed(spans_of(text))


def test_ledger_scans_only_unseen_content(spark):
    path = scratch_path(spark, "ledger")
    docs = odd_docs(spark)
    assert find_secrets(docs, path).count() == docs.count()
    ledger = ContentLedger(spark, path, FOUND)
    scanned = ledger.rows(rule_version(RULES)).count()
    assert scanned == docs.select("text").na.fill("").distinct().count()
    more = docs.select("doc_id", "text").union(spark.createDataFrame([(99, "new")], "doc_id long, text string"))
    assert find_secrets(more, path).count() == more.count()
    assert ledger.rows(rule_version(RULES)).count() == scanned + 1
    assert find_secrets(docs, path, RULES[:1]).count() == docs.count()
    assert ledger.rows(rule_version(RULES[:1])).count() == scanned
    assert find_secrets(no_docs(spark), path).count() == 0
