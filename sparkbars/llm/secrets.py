"""Secret scanning with a ledger of blobs already scanned.

Every version of every file is addressed by the digest of its content.  Only
pairs of blob and rule version that the ledger lacks are scanned; findings are
then joined back to all paths that carry the blob.
"""

from __future__ import annotations

import hashlib
from dataclasses import astuple, dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sparkbars.llm.ledger import ContentLedger


@dataclass(frozen=True)
class Rule:
    """Matches of ``pattern`` whose ``group`` has at least ``least`` characters; shorter ones are dropped after matching."""

    kind: str
    pattern: str
    group: int
    least: int


# Order matters: spans that start together are listed in this order.
RULES = (
    Rule("assign", r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
    # For these two, a too short run of the same letters holds no longer match, so the length stands in the pattern.
    Rule("access", r"AKIA[A-Z0-9]{16,}", 0, 20),
    Rule("hex", r"[0-9a-f]{24,}", 0, 24),
)
# Matches that are placed together.
BLOCK_MATCHES = 256
FOUND = "found array<struct<start: int, rule: int, end: int>>"


def rule_version(rules: tuple[Rule, ...]) -> str:
    return hashlib.sha256(repr([astuple(rule) for rule in rules]).encode()).hexdigest()


def rule_spans(text: Column, number: int, rule: Rule) -> Column:
    """Spans of one rule in code points, as an array of (start, rule, end).

    The text between matches comes from splitting at the same pattern, so a
    match starts where the lengths of all parts and matches before it end.
    Matches are placed in blocks first and blocks in the text then, so that no
    long list is copied for each match.
    """
    pattern = F.lit(rule.pattern)
    matches = F.regexp_extract_all(text, pattern, F.lit(0))
    values = F.regexp_extract_all(text, pattern, F.lit(rule.group))
    pieces = F.arrays_zip(F.split(text, rule.pattern, -1).alias("gap"), matches.alias("match"), values.alias("value"))
    no_spans = F.array().cast("array<struct<start: int, rule: int, end: int>>")

    def step(done: Column, piece: Column) -> Column:
        start = done["at"] + F.length(piece["gap"])
        end = start + F.coalesce(F.length(piece["match"]), F.lit(0))
        here = F.array(F.struct(start.alias("start"), F.lit(number).alias("rule"), end.alias("end")))
        found = F.coalesce(F.length(piece["value"]) >= rule.least, F.lit(False))
        return F.struct(end.alias("at"), F.when(found, F.concat(done["spans"], here)).otherwise(done["spans"]).alias("spans"))

    def next_block(done: Column, block: Column) -> Column:
        moved = F.transform(block["spans"], lambda span: F.struct(
            (span["start"] + done["at"]).alias("start"), span["rule"].alias("rule"), (span["end"] + done["at"]).alias("end")))
        return F.struct((done["at"] + block["at"]).alias("at"), F.concat(done["blocks"], F.array(moved)).alias("blocks"))

    def placed(every: Column) -> Column:
        starts = F.sequence(F.lit(1), F.size(every), F.lit(BLOCK_MATCHES))
        blocks = F.transform(starts, lambda start: F.aggregate(
            F.slice(every, start, F.lit(BLOCK_MATCHES)), F.struct(F.lit(0).alias("at"), no_spans.alias("spans")), step))
        first = F.struct(F.lit(0).alias("at"), F.array().cast("array<array<struct<start: int, rule: int, end: int>>>").alias("blocks"))
        return F.aggregate(blocks, first, next_block, lambda done: F.flatten(done["blocks"]))

    # As the only element of an array, the pieces are made once and not for every block.
    return F.when(text.rlike(rule.pattern), F.transform(F.array(pieces), placed)[0]).otherwise(no_spans)


def scan_text(text: Column, rules: tuple[Rule, ...] = RULES) -> Column:
    """All spans of a text, ordered by start and then by rule."""
    return F.array_sort(reduce(F.concat, [rule_spans(text, i, rule) for i, rule in enumerate(rules)]))


def span_list(found: Column, rules: tuple[Rule, ...] = RULES) -> Column:
    """Spans as ``kind:start:end``, comma-joined."""
    kinds = F.array(*(F.lit(rule.kind) for rule in rules))
    return F.array_join(
        F.transform(found, lambda s: F.concat_ws(":", F.element_at(kinds, s["rule"] + 1), s["start"], s["end"])), ","
    )


def find_secrets(docs: DataFrame, ledger_path: str, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """One row per row of ``docs`` (doc_id, text) with ``found``, its spans.

    Repeated rows each get their row; NULL texts count as empty and have no
    spans.  Columns other than doc_id and text are ignored.
    """
    text = F.coalesce(docs["text"], F.lit(""))
    blobs = docs.select("doc_id", F.sha2(text, 256).alias("digest"), text.alias("text"))
    ledger = ContentLedger(docs.sparkSession, ledger_path, FOUND)
    findings = ledger.fill(blobs.select("digest", "text"), rule_version(rules), lambda t: {"found": scan_text(t, rules)})
    return blobs.select("doc_id", "digest").join(findings, "digest").select("doc_id", "found")
