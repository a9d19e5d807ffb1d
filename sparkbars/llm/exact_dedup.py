"""Exact duplicates by a tree merge of digest runs.

Every input partition yields one run: its distinct digests, each with the
smallest identifier and the number of rows.  In each round, ``fan_in`` runs at a
time are merged in the order of their digests, until one run remains.  Runs are
cut into ranges of digests, so no task holds a whole one.  A digest that a third of
all rows share is one entry per run from the first step on, so no task ever
receives a group of copies.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sparkbars.llm.scratch import saved

# Space, tab, line feed, vertical tab, form feed, carriage return.
WHITE_SPACE = r"[\x20\x09-\x0D]+"
# Runs are cut by so many leading hexadecimal digits of a digest: 4096 ranges.
RANGE_DIGITS = 3


def normalised(text: Column) -> Column:
    """The text with every run of ASCII white space replaced by one space; NULL counts as empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), WHITE_SPACE, " ")


def merge_runs(entries: DataFrame, runs: int, fan_in: int) -> DataFrame:
    """Merge runs of (run, digest, check, keep_order, keep_id, keep_row, group_size) into one.

    Entries are one text only if digest and the independent ``check`` hash both agree.
    """
    key = ["run", "range", "digest", "check"]
    merged = entries.withColumn("range", F.substring("digest", 1, RANGE_DIGITS)).groupBy(*key).agg(
        F.min_by("keep_row", "keep_order").alias("keep_row"), F.min("keep_id").alias("keep_id"),
        F.min("keep_order").alias("keep_order"), F.sum("group_size").alias("group_size"))
    # Each task sorts its range of the runs that meet, so equal digests lie side by side, one of each run at most.
    side_by_side = Window.partitionBy(*key).orderBy("keep_order", F.col("keep_id").asc_nulls_last(), "keep_row")
    all_of_them = side_by_side.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    while runs > 1:
        met = merged.withColumn("run", F.floor(F.col("run") / fan_in).cast("int")).repartition("run", "range")
        merged = met.withColumns({
            "place": F.row_number().over(side_by_side), "group_size": F.sum("group_size").over(all_of_them),
        }).where("place = 1").drop("place")
        runs = -(-runs // fan_in)
    return merged.drop("run", "range", "keep_order")


def exact_duplicates(docs: DataFrame, carry: tuple[str, ...] = (), fan_in: int = 16) -> DataFrame:
    """One row per row of ``docs`` (doc_id, text): which row of its group of equal texts stays.

    Returns doc_id, keep_id (smallest doc_id of the group), group_size, kept,
    text_sha256 and the ``carry`` columns.  Texts are equal when they agree
    after ``normalised``; NULL and empty texts form one group.  Exactly one row
    of a group is kept, also when rows or identifiers repeat; a row with a NULL
    doc_id is kept only where the whole group has none.  Other columns are ignored.
    """
    text = normalised(docs["text"])
    rows = saved(
        docs.select(
            "doc_id", *carry,
            F.sha2(text, 256).alias("text_sha256"),
            F.xxhash64(text).alias("check"),
            F.spark_partition_id().alias("run"),
            F.monotonically_increasing_id().alias("row"),
        ),
        "text-digests",
    )
    runs = (rows.agg(F.max("run")).first()[0] or 0) + 1
    entries = rows.select(
        "run", F.col("text_sha256").alias("digest"), "check",
        F.coalesce(F.col("doc_id").cast("long"), F.lit(2**63 - 1)).alias("keep_order"),
        F.col("doc_id").alias("keep_id"), F.col("row").alias("keep_row"), F.lit(1).cast("long").alias("group_size"),
    )
    groups = saved(merge_runs(entries, runs, fan_in), "text-groups")
    same = (rows["text_sha256"] == groups["digest"]) & (rows["check"] == groups["check"])
    return rows.join(groups, same).select(
        rows["doc_id"], "keep_id", "group_size", (F.col("row") == F.col("keep_row")).alias("kept"),
        "text_sha256", *(rows[c] for c in carry),
    )
