"""Byte-level BPE encoding and decoding over Arrow batches.

Every byte stands for one printable character, so a vocabulary of byte strings
becomes an ordinary BPE model; decoding reverses that table on bytes, so a
character split over several tokens comes back whole.
"""

from __future__ import annotations

import base64
import ctypes
import re
from collections.abc import Iterator
from functools import cache
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, StructField, StructType
from tokenizers import Regex, Tokenizer
from tokenizers.models import BPE
from tokenizers.pre_tokenizers import ByteLevel, Sequence, Split

# The split pattern that the rank files are made for.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

# Unicode white space; Python's own \s has four more characters.
_SPACE = "".join(map(chr, [*range(9, 14), 32, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000]))
_PIECE = re.compile(f" ?[^{_SPACE}]+|[{_SPACE}]+(?![^{_SPACE}])|[{_SPACE}]+")
# Distinct pieces, and characters in them, whose ids one task remembers; as many older ones are kept beside them.
REMEMBERED_PIECES, REMEMBERED_CHARACTERS = 700_000, 14_000_000
# Tokens that are decoded at once.
DECODED_AT_ONCE = 1 << 20
# Bytes of text that are encoded together; a longer text is taken alone.
SPLIT_AT_ONCE = 1_000_000


@cache
def byte_characters() -> list[str]:
    """The character that stands for each byte: itself where printable, else the next one from 256 on."""
    printable = {*range(33, 127), *range(161, 173), *range(174, 256)}
    spare = iter(range(256, 512))
    return [chr(byte if byte in printable else next(spare)) for byte in range(256)]


def read_ranks(path: str) -> dict[bytes, int]:
    """Token bytes and their ranks, from a file of base64 tokens and numbers."""
    return {base64.b64decode(token): int(rank)
            for token, rank in map(bytes.split, Path(path).read_bytes().splitlines())}


def merge_list(ranks: dict[bytes, int]) -> list[tuple[bytes, bytes]]:
    """Every pair of tokens that joins into a token, the joined token's rank first."""
    merges = []
    for token in sorted(ranks, key=ranks.__getitem__):
        splits = ((token[:at], token[at:]) for at in range(1, len(token)))
        merges += [pair for pair in splits if pair[0] in ranks and pair[1] in ranks]
    return merges


def tokenizer_of(ranks: dict[bytes, int]) -> Tokenizer:
    """The rank file as a tokenizer that spells bytes as characters."""
    letters = byte_characters()
    spelled = {token: "".join(letters[byte] for byte in token) for token in ranks}
    tokenizer = Tokenizer(BPE(
        vocab={spelled[token]: rank for token, rank in ranks.items()},
        merges=[(spelled[one], spelled[other]) for one, other in merge_list(ranks)], ignore_merges=True,
    ))
    tokenizer.pre_tokenizer = Sequence(
        [Split(Regex(SPLIT_PATTERN), "isolated"), ByteLevel(add_prefix_space=False, use_regex=False)])
    return tokenizer


class PieceCodes(dict):
    """Packed token ids (little-endian, 32 bits) of text pieces already met.

    When too many are held they become the older ones, which are forgotten next time unless they are met again.
    """

    def __init__(self, tokenizer: Tokenizer, lengths: np.ndarray):
        """``lengths`` has the number of bytes of each token."""
        self.tokenizer, self.lengths, self.characters = tokenizer, lengths, 0
        self.older: dict[str, bytes] = {}

    def learn(self, pieces: list[str]) -> None:
        """Encode new pieces in one text, and cut its ids where the pieces' bytes end.

        Pieces without a leading space follow a line feed, which stays a token of its own there.
        """
        parts = [part for piece in pieces for part in ((piece,) if piece[0] == " " else ("\n", piece))]
        [encoded] = self.tokenizer.encode_batch_fast(["".join(parts)], add_special_tokens=False)
        ids = np.array(encoded.ids, dtype="<u4")
        ends = np.searchsorted(np.cumsum(self.lengths[ids]), np.cumsum([len(part.encode()) for part in parts])) + 1
        packed, start = ids.tobytes(), 0
        for part, end in zip(parts, (4 * ends).tolist(), strict=True):
            self[part] = packed[start:end]
            start = end

    def encode(self, texts: list[str]) -> list[bytes]:
        """Token ids of each text as little-endian unsigned 32-bit integers."""
        split = [_PIECE.findall(text) for text in texts]
        missing = {piece for piece in set().union(*split) if piece not in self}
        self.characters += sum(map(len, missing))
        self.update((piece, self.older[piece]) for piece in missing & self.older.keys())
        new = list(missing - self.older.keys())
        blank = [piece for piece in new if not piece.strip(_SPACE)]
        for piece, encoded in zip(blank, self.tokenizer.encode_batch(blank, add_special_tokens=False), strict=True):
            self[piece] = np.array(encoded.ids, dtype="<u4").tobytes()
        words = [piece for piece in new if piece not in self]
        for first in range(0, len(words), 10_000):
            self.learn(words[first:first + 10_000])
        packed = [b"".join(map(self.__getitem__, pieces)) for pieces in split]
        if len(self) > REMEMBERED_PIECES or self.characters > REMEMBERED_CHARACTERS:
            self.older = dict(self) if self.characters <= 2 * REMEMBERED_CHARACTERS else {}
            self.clear()
            self.characters = 0
        return packed


def return_freed_memory() -> None:
    """Give freed memory back to the system; the C library would keep much of it for as long as the worker lives."""
    if trim := getattr(ctypes.CDLL(None), "malloc_trim", None):
        trim(0)


def character_spans(text: str, ids: bytes, lengths: np.ndarray) -> np.ndarray:
    """First and last character (exclusive) of every token, as rows of two.

    ``lengths`` has each token's bytes.  Tokens that share a split character
    both span it.
    """
    ends = np.cumsum(lengths[np.frombuffer(ids, dtype="<u4")])
    if not len(ends):
        return np.empty((0, 2), np.int64)
    starts = np.concatenate([[0], ends[:-1]])
    if text.isascii():
        return np.stack([starts, ends], axis=1)
    raw = np.frombuffer(text.encode(), dtype=np.uint8)
    character = np.cumsum((raw & 0xC0) != 0x80) - 1
    return np.stack([character[starts], character[ends - 1] + 1], axis=1)


class TokenTable:
    """The bytes of all tokens in one array, from which packed ids are decoded."""

    def __init__(self, tokens: list[bytes]):
        self.lengths = np.array([len(token) for token in tokens], dtype=np.int64)
        self.starts = np.cumsum(self.lengths) - self.lengths
        self.letters = np.frombuffer(b"".join(tokens), dtype=np.uint8)

    def decode(self, packed: bytes) -> bytes:
        """The bytes that packed token ids stand for."""
        ids, parts = np.frombuffer(packed, dtype="<u4"), []
        for first in range(0, len(ids), DECODED_AT_ONCE):
            some = ids[first: first + DECODED_AT_ONCE]
            lengths = self.lengths[some]
            ends = np.cumsum(lengths)
            # Where each byte lies in the table: its token's start, and on from there.
            at = np.arange(ends[-1]) + np.repeat(self.starts[some] - ends + lengths, lengths)
            parts.append(self.letters[at].tobytes())
        return b"".join(parts)


def token_bytes(ranks: dict[bytes, int]) -> list[bytes]:
    """Token bytes by id; ids that the file leaves free are empty."""
    tokens = [b""] * (max(ranks.values()) + 1)
    for token, rank in ranks.items():
        tokens[rank] = token
    return tokens


def _parts(texts: pa.Array) -> Iterator[slice]:
    """Slices of a batch with at most ``SPLIT_AT_ONCE`` bytes of text each, or one longer text."""
    sizes = pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False)
    first, held = 0, 0
    for row, size in enumerate(sizes.tolist()):
        if row > first and held + size > SPLIT_AT_ONCE:
            yield slice(first, row)
            first, held = row, 0
        held += size
    yield slice(first, len(texts))


def _span_lists(texts: list[str], ids: list[bytes], lengths: np.ndarray) -> pa.Array:
    spans = [character_spans(text, packed, lengths) for text, packed in zip(texts, ids, strict=True)]
    starts, ends = np.concatenate([np.empty((0, 2), np.int64), *spans]).astype(np.int32).T
    offsets = np.concatenate([[0], np.cumsum([len(rows) for rows in spans])]).astype(np.int32)
    return pa.ListArray.from_arrays(offsets, pa.StructArray.from_arrays([pa.array(starts), pa.array(ends)], ["start", "end"]))


def encode_texts(docs: DataFrame, ranks_file: str, offsets: bool = False, decode: bool = False) -> DataFrame:
    """``docs`` (text, ...) with its columns and ``token_ids``, packed as little-endian unsigned 32-bit integers.

    With ``offsets``, ``token_spans`` has the characters each token covers.  With ``decode``, ``decoded`` has the
    bytes that the ids stand for, as ``decode_texts`` gives them, from the same pass.
    Every text is encoded whole, special strings as ordinary text; NULL and
    empty texts have no tokens.  A column named like a result is replaced.
    """
    ranks = read_ranks(ranks_file)
    lengths = np.array([len(token) for token in token_bytes(ranks)], dtype=np.int64)
    model = docs.sparkSession.sparkContext.broadcast((tokenizer_of(ranks).to_str(), token_bytes(ranks)))
    span = StructType().add("start", "integer").add("end", "integer")
    results = {"token_ids": BinaryType()} | ({"token_spans": ArrayType(span)} if offsets else {}) | (
        {"decoded": BinaryType()} if decode else {})
    kept = docs.drop(*results)
    schema = StructType([*kept.schema, *(StructField(name, kind) for name, kind in results.items())])

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer, tokens = model.value
        table = TokenTable(tokens)
        # These go with the task: an idle worker that kept them would take memory from whatever runs next.
        codes = PieceCodes(Tokenizer.from_str(tokenizer), lengths)
        try:
            for batch in batches:
                for part in _parts(batch.column("text")) if len(batch) else ():
                    rows = batch.slice(part.start, part.stop - part.start)
                    texts = [text or "" for text in rows.column("text").to_pylist()]
                    ids = codes.encode(texts)
                    columns = [*rows.columns, pa.array(ids, pa.binary())]
                    if offsets:
                        columns.append(_span_lists(texts, ids, lengths))
                    if decode:
                        columns.append(pa.array(map(table.decode, ids), pa.binary()))
                    yield pa.RecordBatch.from_arrays(columns, names=schema.names)
        finally:
            del codes
            return_freed_memory()

    return kept.mapInArrow(encode, schema)


def decode_texts(encoded: DataFrame, ranks_file: str) -> DataFrame:
    """``encoded`` (token_ids, ...) with its columns and ``decoded``, the bytes of the text."""
    tokens = encoded.sparkSession.sparkContext.broadcast(token_bytes(read_ranks(ranks_file)))

    @F.pandas_udf("binary")
    def decode(ids: pd.Series) -> pd.Series:
        table = TokenTable(tokens.value)
        return pd.Series([table.decode(packed) for packed in ids], dtype=object)

    return encoded.withColumn("decoded", decode("token_ids"))
