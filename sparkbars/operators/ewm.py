"""The recursive exponential mean behind the RSI fallback.

For a value x that comes g rows after the previous known value, the mean m
becomes (q*m + alpha*x) / (q + alpha) with q = (1 - alpha)**g; it starts at the
first known value and holds across missing rows.  A row reports m once
``min_obs`` values have been seen.

Each known value maps the mean before it to a*m + b, so the mean after n of them is
A * (m + sum(b_i / A_i)), where A_i is the product of the first i factors a.  Both are
running window values.  A shrinks with every row, so positions are cut into blocks in
which it stays far from zero; blocks are scanned side by side.  A series of more than one block
then chains its blocks, one summary row each; no other step leaves the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

# (1 - 1/14) ** 4096 is about 1e-132, well inside what a double holds.
BLOCK_ROWS = 4096


def _chain(columns: list[str], alpha: float):
    """Per series: walk the summaries of its blocks and tell the mean that each one enters with.

    ``m_in`` holds until the block's first known value, ``m_first`` from there on.
    """

    def run(pdf):
        import pandas as pd

        means, seen, last, rows = dict.fromkeys(columns), 0, None, []
        for block in pdf.sort_values("block").to_dict("records"):
            row = {"key": block["key"], "block": block["block"], "seen_in": seen}
            row |= {"m_in_" + c: means[c] for c in columns}
            if block["seen"]:
                q = (1.0 - alpha) ** (block["first_rn"] - last) if seen else 0.0
                for c in columns:
                    first = block["first_" + c]
                    first = (q * means[c] + alpha * first) / (q + alpha) if seen else first
                    row["m_first_" + c] = first
                    means[c] = block["scale"] * (first + block["added_" + c])
                seen, last = seen + block["seen"], block["last_rn"]
            rows.append(row)
        return pd.DataFrame(rows, columns=["key", "block", "seen_in", *(p + c for p in ("m_in_", "m_first_") for c in columns)])

    return run


def _entering_means(blocks: DataFrame, columns: list[str], alpha: float, key_type: T.DataType) -> DataFrame:
    schema = T.StructType([T.StructField("key", key_type)]).add("block", "long").add("seen_in", "long")
    for name in (p + c for p in ("m_in_", "m_first_") for c in columns):
        schema = schema.add(name, "double")
    return blocks.groupBy("key").applyInPandas(_chain(columns, alpha), schema)


def with_ewm(rows: DataFrame, columns: list[str], alpha: float, min_obs: int, long_series: bool = True) -> DataFrame:
    """``rows`` (key, rn, value columns and others) with ``ewm_<c>`` for each value column.

    ``rn`` numbers the rows of a series from 1; the value columns are missing in the same rows.
    Without ``long_series`` the caller knows that no series has more than ``BLOCK_ROWS`` rows.
    """
    block = Window.partitionBy("key", "block").orderBy("rn")
    so_far, before = (block.rowsBetween(Window.unboundedPreceding, end) for end in (0, -1))
    known_rn = F.when(F.col(columns[0]).isNotNull(), F.col("rn"))
    q = F.pow(F.lit(1.0 - alpha), known_rn - F.last(known_rn, ignorenulls=True).over(before))
    scanned = (
        rows.withColumn("block", F.floor((F.col("rn") - 1) / BLOCK_ROWS))
        .withColumn("q", q)  # missing on unknown rows and on a block's first known one
        .withColumn("scale", F.product(F.coalesce(F.col("q") / (F.col("q") + alpha), F.lit(1.0))).over(so_far))
        .withColumn("seen", F.count(known_rn).over(so_far))
    )
    for c in columns:
        share = alpha * F.col(c) / ((F.col("q") + alpha) * F.col("scale"))
        scanned = scanned.withColumn("added_" + c, F.sum(F.coalesce(share, F.lit(0.0))).over(so_far))
        scanned = scanned.withColumn("first_" + c, F.first(c, ignorenulls=True).over(so_far))

    def mean(c: str, first: str) -> Column:
        return F.col("scale") * (F.col(first + c) + F.col("added_" + c))

    if not long_series:
        means = {"ewm_" + c: F.when(F.col("seen") >= min_obs, mean(c, "first_")) for c in columns}
        return scanned.withColumns(means).select(*rows.columns, *means)

    at_end = [name for c in columns for name in ("added_" + c, "first_" + c)]
    blocks = scanned.groupBy("key", "block").agg(
        F.min(known_rn).alias("first_rn"), F.max(known_rn).alias("last_rn"), F.max("seen").alias("seen"),
        *(F.max_by(name, "rn").alias(name) for name in ("scale", *at_end)))
    entering = _entering_means(blocks, columns, alpha, rows.schema["key"].dataType)
    entering = entering.withColumnsRenamed({"key": "in_key", "block": "in_block"})
    joined = scanned.join(entering, F.col("key").eqNullSafe(F.col("in_key")) & (F.col("block") == F.col("in_block")))
    means = {
        "ewm_" + c: F.when(F.col("seen") + F.col("seen_in") >= min_obs,
                           F.when(F.col("seen") > 0, mean(c, "m_first_")).otherwise(F.col("m_in_" + c)))
        for c in columns
    }
    return joined.withColumns(means).select(*rows.columns, *means)
