"""Token counts through a cache keyed by content and tokenizer version."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import cache
from pathlib import Path

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from sparkbars.llm.exact_dedup import normalised
from sparkbars.llm.ledger import ContentLedger

# Distinct words whose counts one Python worker remembers.
REMEMBERED_WORDS = 1_000_000


class WordCounts(dict):
    """Token counts of single words already met."""

    def __init__(self, tokenizer: Tokenizer):
        self.tokenizer = tokenizer

    def learn(self, words: list[str]) -> None:
        """Encode new words in one text, and count the tokens that end inside each word."""
        encoded = self.tokenizer.encode(" ".join(words), add_special_tokens=False)
        token_ends = np.array([end for _, end in encoded.offsets], dtype=np.int64)
        word_ends = np.cumsum([len(word) + 1 for word in words]) - 1
        counts = np.diff(np.searchsorted(token_ends, word_ends, side="right"), prepend=0)
        self.update(zip((word.encode() for word in words), counts.tolist(), strict=True))

    def of_texts(self, texts: list[bytes]) -> list[int]:
        if len(self) > REMEMBERED_WORDS:
            self.clear()
        split = [text.split() for text in texts]
        new = [word.decode() for word in {word for words in split for word in words if word not in self}]
        for first in range(0, len(new), 10_000):
            self.learn(new[first:first + 10_000])
        return [sum(map(self.__getitem__, words)) for words in split]


@cache
def worker_counts(tokenizer_json: str) -> WordCounts:
    """The words this Python worker knows, shared by all its tasks."""
    return WordCounts(Tokenizer.from_str(tokenizer_json))


def token_counter(tokenizer_json: str):
    """A pandas UDF that counts a text's tokens, for tokenizers that drop white space.

    Such a tokenizer never joins letters across white space, so a text has as
    many tokens as its words have; each distinct word is encoded once.
    """

    @F.pandas_udf("long")
    def count(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        words = worker_counts(tokenizer_json)
        for texts in batches:
            yield pd.Series(words.of_texts([text.encode() for text in texts]), dtype="int64")

    return count


def count_tokens(docs: DataFrame, tokenizer_file: str, cache_path: str) -> DataFrame:
    """One row per row of ``docs`` (doc_id, text): doc_id, n_bytes and n_tokens.

    Counts are those of the whole text without added special tokens.  Texts
    that differ only in ASCII white space share a cache entry.  NULL texts count
    as empty, which has no tokens.  Columns other than doc_id and text are
    ignored; repeated rows each get their row.
    """
    tokenizer_json = Path(tokenizer_file).read_text(encoding="utf-8")
    version = hashlib.sha256(tokenizer_json.encode()).hexdigest()
    text: Column = F.coalesce(docs["text"], F.lit(""))
    content = normalised(docs["text"])
    keyed = docs.select("doc_id", F.octet_length(text).cast("long").alias("n_bytes"),
                        F.sha2(content, 256).alias("digest"), content.alias("text"))
    cache = ContentLedger(docs.sparkSession, cache_path, "n_tokens long")
    counter = token_counter(tokenizer_json)
    counts = cache.fill(keyed.select("digest", "text"), version, lambda t: {"n_tokens": counter(t)})
    return keyed.select("doc_id", "n_bytes", "digest").join(counts, "digest").select("doc_id", "n_bytes", "n_tokens")
