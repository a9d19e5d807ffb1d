import gc
import hashlib
import os

import numpy as np
import pandas as pd
import tiktoken
from tokenizers import Tokenizer

from sparkbars.llm import byte_bpe
from sparkbars.llm.queries import document_byte_tokens, document_token_counts
from sparkbars.llm.scratch import scratch_path
from sparkbars.llm.token_counts import count_tokens
from tests.llm.corpus import ODD_TEXTS, base, each_scale, no_docs, odd_docs, table

WORDS = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
RANKS = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")


def library_encoding():
    return tiktoken.Encoding("test", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks=byte_bpe.read_ranks(RANKS), special_tokens={})


@each_scale
def test_counts_equal_whole_texts(spark, scale):
    tokenizer = Tokenizer.from_file(WORDS)
    docs = {d["doc_id"]: d["text"] or "" for d in table(spark, scale, "documents")}
    found = document_token_counts(spark, base(scale)).collect()
    assert len(found) == len(docs)
    for row in found:
        text = docs[row["doc_id"]]
        n = len(tokenizer.encode(text, add_special_tokens=False).ids)
        assert (row["n_bytes"], row["n_tokens"], row["over_limit"]) == (len(text.encode()), n, n > 2048)


def test_counts_of_odd_rows_and_a_filled_cache(spark):
    tokenizer, docs, cache = Tokenizer.from_file(WORDS), odd_docs(spark), scratch_path(spark, "cache")
    for _ in range(2):
        found = count_tokens(docs, WORDS, cache)
        assert found.count() == docs.count()
        counts = {row["doc_id"]: row["n_tokens"] for row in found.where("doc_id is not null").collect()}
        assert counts == {i: len(tokenizer.encode(t or "", add_special_tokens=False).ids) for i, t in enumerate(ODD_TEXTS)}
    assert count_tokens(no_docs(spark), WORDS, cache).count() == 0


@each_scale
def test_byte_tokens_equal_the_library(spark, scale):
    encoding = library_encoding()
    docs = {d["doc_id"]: d["text"] or "" for d in table(spark, scale, "documents")}
    found = document_byte_tokens(spark, base(scale)).collect()
    assert len(found) == len(docs)
    for row in found:
        ids = np.array(encoding.encode_ordinary(docs[row["doc_id"]]), dtype="<u4")
        assert (row["n_tokens"], row["ids_sha256"]) == (len(ids), hashlib.sha256(ids.tobytes()).hexdigest())
        assert row["decoded_sha256"] == hashlib.sha256(docs[row["doc_id"]].encode()).hexdigest()


def test_byte_tokens_of_odd_rows_with_character_spans(spark):
    encoding, docs = library_encoding(), odd_docs(spark)
    encoded = byte_bpe.encode_texts(docs, RANKS, offsets=True)
    rows = byte_bpe.decode_texts(encoded, RANKS).collect()
    assert len(rows) == docs.count()
    for row in rows:
        text = row["text"] or ""
        ids = np.frombuffer(row["token_ids"], dtype="<u4").tolist()
        assert ids == encoding.encode_ordinary(text) and bytes(row["decoded"]) == text.encode()
        assert len(row["token_spans"]) == len(ids)
        for token, (start, end) in zip(ids, row["token_spans"], strict=True):
            assert encoding.decode_single_token_bytes(token) in text[start:end].encode()
    assert byte_bpe.decode_texts(byte_bpe.encode_texts(no_docs(spark), RANKS), RANKS).count() == 0
    together = byte_bpe.encode_texts(docs, RANKS, decode=True)
    assert together.columns == [c for c in docs.columns if c != "token_ids"] + ["token_ids", "decoded"]
    assert sorted(bytes(r["decoded"]) for r in together.collect()) == sorted(bytes(r["decoded"]) for r in rows)


def test_forgetting_pieces_changes_no_ids(monkeypatch):
    ranks = byte_bpe.read_ranks(RANKS)
    lengths = np.array([len(token) for token in byte_bpe.token_bytes(ranks)])
    monkeypatch.setattr(byte_bpe, "REMEMBERED_CHARACTERS", 10)
    codes = byte_bpe.PieceCodes(byte_bpe.tokenizer_of(ranks), lengths)
    texts = [text or "" for text in ODD_TEXTS]
    for _ in range(2):
        found = [np.frombuffer(ids, dtype="<u4").tolist() for ids in codes.encode(texts)]
        assert found == [library_encoding().encode_ordinary(text) for text in texts] and not codes


def test_idle_workers_hold_no_pieces(spark):
    def held(batches):
        for rows in batches:
            codes = [each for each in gc.get_objects() if type(each).__name__ == "PieceCodes"]
            yield pd.DataFrame({"n": [len(codes)] * len(rows)})

    docs = spark.read.parquet(f"{base('sf0.01')}/documents.parquet").repartition(8)
    assert byte_bpe.encode_texts(docs, RANKS).where("octet_length(token_ids) > 0").count() > 0
    assert {row["n"] for row in spark.range(0, 64, 1, 8).mapInPandas(held, "n long").collect()} == {0}
