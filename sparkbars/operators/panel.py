"""Splitting hot series so that no series has to fit in one task.

The window operators partition by instrument.  That is one exchange and one
sort for the whole feature set, and it is the right plan while every series
is of calendar size.  A series that holds a large share of all rows (an
instrument every loader carries, read from overlapping snapshots) would
instead sit in one task.  Such *hot* series take a second, exact path:

1. Index.  Every row gets its position ``_rn`` in its series.  Rows are
   counted per (series, date) and value; running sums over those counts give each date's and
   each value's first position.  Rows equal in date and values may take any order; more of them
   than ``split_key_rows`` are salted into sub-groups, each with its own start.
2. Chunk.  Positions are cut into chunks of ``chunk_rows``; the last
   ``halo_rows`` rows of each chunk are copied into the next chunk as a halo,
   so every fixed-length window (lags up to 10, frames up to 21 rows plus one
   lag) sees the rows it needs.  Halo rows are dropped from the output.
3. Carry.  The last known close, which reaches back without bound, gets a carry-in
   per chunk, a running aggregate over one summary row per chunk.

Which series are hot is decided from per-series row counts, a map-side
combined aggregate; at most ``total_rows / hot_rows`` series can qualify, so
the list handed to the plan is bounded by construction.  The hot rows are
checkpointed (to ``spark.checkpoint.dir``) with their row ids before they are
numbered, which keeps the numbering stable when tasks are re-executed.
"""

from __future__ import annotations

from collections import OrderedDict
from dataclasses import dataclass, replace
from functools import reduce

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from sparkbars.operators.ewm import BLOCK_ROWS
from sparkbars.operators.series import TIEBREAK, series_window
from sparkbars.session import dealt, ensure_checkpoint_dir

HOT_SERIES_ROWS = 5_000_000
CHUNK_ROWS = 1_000_000
HALO_ROWS = 32
SPLIT_KEY_ROWS = 1_000_000


@dataclass(frozen=True)
class SplitPolicy:
    """When a series counts as hot and how it is cut."""

    hot_rows: int = HOT_SERIES_ROWS
    chunk_rows: int = CHUNK_ROWS
    halo_rows: int = HALO_ROWS
    split_key_rows: int = SPLIT_KEY_ROWS

    def covering(self, rows: int) -> SplitPolicy:
        """This policy with chunks and halos long enough for a window that looks back ``rows`` rows."""
        return replace(self, halo_rows=max(self.halo_rows, rows + 1), chunk_rows=max(self.chunk_rows, rows + 1))


DEFAULT_POLICY = SplitPolicy()


@dataclass
class SeriesFrame:
    """Rows plus the window over which one path evaluates its series.

    ``keep`` selects the rows that belong in the output (not halo copies);
    ``carry_close`` is the carry-in from earlier chunks (NULL on the
    whole-series path).  ``chunked`` tells whether rows of one series are spread over
    several window partitions, ``long_series`` whether one may have more rows than the
    exponential mean scans at once.
    """

    rows: DataFrame
    key: str
    w: WindowSpec
    rn: Column
    keep: Column
    carry_close: Column
    chunked: bool
    long_series: bool


def _null_safe_join(left: DataFrame, right: DataFrame, cols: list[str]) -> DataFrame:
    right = right.withColumnsRenamed({c: f"_right_{c}" for c in cols})
    cond = reduce(Column.__and__, (F.col(c).eqNullSafe(F.col(f"_right_{c}")) for c in cols))
    return left.join(right, cond).drop(*(f"_right_{c}" for c in cols))


_HOT_MEMO: OrderedDict = OrderedDict()
_HOT_MEMO_SIZE = 64


def hot_series(df: DataFrame, key: str, policy: SplitPolicy) -> tuple[list, int, int]:
    """Instruments with more than ``policy.hot_rows`` rows (at most total / hot_rows), the longest series' rows and all rows.

    The answer is remembered per input plan for the session, so operators that
    read the same table in one job count it once.  A stale answer only moves
    a series between two exact paths; it never changes a result.
    """
    memo_key = (df.semanticHash(), key, policy.hot_rows)
    if memo_key in _HOT_MEMO:
        _HOT_MEMO.move_to_end(memo_key)
        return _HOT_MEMO[memo_key]
    counts = df.groupBy(key).agg(F.count(F.lit(1)).alias("_n"))
    hot, longest, total = counts.agg(
        F.collect_list(F.when(F.col("_n") > policy.hot_rows, F.struct(key))), F.coalesce(F.max("_n"), F.lit(0)),
        F.coalesce(F.sum("_n"), F.lit(0))).first()
    _HOT_MEMO[memo_key] = [row[0] for row in hot], longest, total
    while len(_HOT_MEMO) > _HOT_MEMO_SIZE:
        _HOT_MEMO.popitem(last=False)
    return _HOT_MEMO[memo_key]


def _is_in(key: str, values: list) -> Column:
    has_null = any(v is None for v in values)
    rest = [v for v in values if v is not None]
    # A NULL instrument is in no list of names, so that its rows stay on one of the two paths.
    cond = F.coalesce(F.col(key).isin(rest), F.lit(False)) if rest else F.lit(False)
    if has_null:
        cond = cond | F.col(key).isNull()
    return cond


def index_rows(df: DataFrame, key: str, policy: SplitPolicy) -> DataFrame:
    """Add ``_rn``, the 1-based position of each row in its series (value order within a date)."""
    ties = [c for c in TIEBREAK if c in df.columns]
    rows = df if "_uid" in df.columns else df.withColumn("_uid", F.monotonically_increasing_id())
    per_value = rows.groupBy(key, "date", *ties).agg(F.count(F.lit(1)).alias("_n"))
    per_date = per_value.groupBy(key, "date").agg(F.sum("_n").alias("_n"))

    def start(column: str, *group: str, order: list[Column]) -> Column:
        before = Window.partitionBy(*group).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
        return F.coalesce(F.sum(column).over(before), F.lit(0))

    dates = per_date.select(key, "date", start("_n", key, order=[F.col("date").asc_nulls_last()]).alias("_date_start"))
    values = per_value.select(
        key, "date", *ties, start("_n", key, "date", order=[F.col(c).asc_nulls_last() for c in ties]).alias("_value_start"),
        F.ceil(F.col("_n") / F.lit(policy.split_key_rows)).cast("long").alias("_salts"))
    rows = _null_safe_join(rows, _null_safe_join(values, dates, [key, "date"]), [key, "date", *ties])

    group = [key, "date", *ties, "_salt"]
    rows = rows.withColumn("_salt", F.pmod(F.xxhash64("_uid"), F.col("_salts")))
    per_salt = rows.groupBy(*group).agg(F.count(F.lit(1)).alias("_m"))
    salts = per_salt.select(*group, start("_m", *group[:-1], order=[F.col("_salt")]).alias("_salt_start"))
    rows = _null_safe_join(rows, salts, group)
    place = F.row_number().over(Window.partitionBy(*group).orderBy("_uid"))
    rn = F.col("_date_start") + F.col("_value_start") + F.col("_salt_start") + place
    return rows.withColumn("_rn", rn.cast("long")).drop(
        "_uid", "_salts", "_salt", "_date_start", "_value_start", "_salt_start")


def chunk_rows(indexed: DataFrame, policy: SplitPolicy) -> DataFrame:
    """Cut positions into chunks and copy each chunk's tail into the next one as halo."""
    c = F.floor((F.col("_rn") - 1) / policy.chunk_rows)
    base = indexed.withColumn("_chunk", c.cast("long")).withColumn("_halo", F.lit(False))
    tail = F.pmod(F.col("_rn") - 1, F.lit(policy.chunk_rows)) >= policy.chunk_rows - policy.halo_rows
    halo = base.where(tail).withColumn("_chunk", F.col("_chunk") + 1).withColumn("_halo", F.lit(True))
    return base.unionByName(halo)


def _carry_ins(chunked: DataFrame, key: str, policy: SplitPolicy) -> DataFrame:
    """Per (series, chunk): the last known close before the chunk's halo."""
    own = chunked.where(~F.col("_halo"))
    in_tail = F.pmod(F.col("_rn") - 1, F.lit(policy.chunk_rows)) >= policy.chunk_rows - policy.halo_rows
    known = F.col("close").isNotNull()
    summary = own.groupBy(key, "_chunk").agg(
        F.max_by(F.col("close"), F.when(known, F.col("_rn"))).alias("_last_close"),
        F.max_by(F.col("close"), F.when(known & ~in_tail, F.col("_rn"))).alias("_last_body_close"),
    )
    by_chunk = Window.partitionBy(key).orderBy("_chunk")
    before_previous = by_chunk.rowsBetween(Window.unboundedPreceding, -2)
    before = by_chunk.rowsBetween(Window.unboundedPreceding, -1)
    previous_body = F.lag("_last_body_close", 1).over(by_chunk)
    previous_tail_start = F.lag("_chunk", 1).over(by_chunk)
    carry = F.when(
        previous_tail_start == F.col("_chunk") - 1,
        F.coalesce(previous_body, F.last("_last_close", ignorenulls=True).over(before_previous)),
    ).otherwise(F.last("_last_close", ignorenulls=True).over(before))
    return summary.select(key, "_chunk", carry.alias("_carry_close"))


def first_of_each_date(df: DataFrame, key: str) -> DataFrame:
    """One row per (series, date): the first in value order (NULLs last).

    A map-side-combined minimum over a struct whose fields order NULLs last,
    so any number of copies of one key costs one partial row per task.
    """
    ties = [c for c in TIEBREAK if c in df.columns]
    others = [c for c in df.columns if c not in ties and c not in (key, "date")]
    parts = []
    for c in ties:
        parts += [F.col(c).isNull().alias(f"_null_{c}"), F.col(c).alias(c)]
    parts += [F.col(c) for c in others]
    best = df.groupBy(key, "date").agg(F.min(F.struct(*parts)).alias("_v"))
    return best.select(key, "date", *[F.col(f"_v.{c}").alias(c) for c in ties + others]).select(*df.columns)


def split_frames(df: DataFrame, key: str, policy: SplitPolicy = DEFAULT_POLICY, dedupe: bool = False,
                 heat: DataFrame | None = None) -> list[SeriesFrame]:
    """The cold rows as one whole-series frame and the hot series, if any, chunked.

    ``df`` must already carry a NaN-cleaned ``close``.  With ``dedupe`` only the
    first row of each (series, date) in value order is kept: on the cold path by
    comparing with the previous row's date inside the series window (no extra
    exchange), on the hot path by a combined aggregate before indexing.

    ``heat`` is an optional cheaper table holding at least the rows of ``df``
    (same key column) to count instead; over-counting only sends a series down
    the other exact path.
    """
    hot, longest, total = hot_series(heat if heat is not None else df, key, policy)
    # The series windows use this exchange, so a task sorts no more rows of a larger table.
    cold_rows = dealt(df.where(~_is_in(key, hot)) if hot else df, total, key)
    w_cold = series_window(df, key)
    if dedupe:
        first = F.coalesce(F.lag("date", 1).over(w_cold) != F.col("date"), F.lit(True))
        cold_rows = cold_rows.withColumn("_first", first).where(F.col("_first")).drop("_first")
    frames = [
        SeriesFrame(
            rows=cold_rows,
            key=key,
            w=w_cold,
            rn=F.row_number().over(w_cold),
            keep=F.lit(True),
            carry_close=F.lit(None).cast("double"),
            chunked=False,
            long_series=longest > BLOCK_ROWS,
        )
    ]
    if hot:
        hot_part = df.where(_is_in(key, hot))
        if dedupe:
            hot_part = first_of_each_date(hot_part, key)
        # Row ids drive the salting of repeated dates; they are fixed in the
        # checkpoint folder so that a re-executed task cannot renumber rows.
        ensure_checkpoint_dir(df.sparkSession)
        hot_part = hot_part.withColumn("_uid", F.monotonically_increasing_id()).checkpoint(eager=True)
        chunked = chunk_rows(index_rows(hot_part, key, policy), policy)
        w = Window.partitionBy(key, "_chunk").orderBy("_rn")
        rows = _null_safe_join(chunked, _carry_ins(chunked, key, policy), [key, "_chunk"])
        frames.append(
            SeriesFrame(
                rows=rows,
                key=key,
                w=w,
                rn=F.col("_rn"),
                keep=~F.col("_halo"),
                carry_close=F.col("_carry_close"),
                chunked=True,
                long_series=True,
            )
        )
    return frames


def union_all(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
