"""Ordered per-key computations that stay balanced when one key is huge.

A window partitioned by key sends every row of that key to one task, so a key
holding a large share of the rows (a placeholder driver, a busy account, a
frequent word) turns one task into the whole job. The helpers here split such
keys instead:

1. one aggregate counts the rows per key; keys above ``rows_per_block`` are
   *hot* (there are at most ``rows / rows_per_block`` of them);
2. for hot keys only, ``percentile_approx`` of the first order column gives
   block boundaries, collected to the driver (at most one for every
   ``rows_per_block`` rows, and ``MOST_BOUNDARIES`` in all) so every later stage sees the very same
   boundaries, also when a stage is re-run after an executor loss;
3. each row's block is the number of its key's boundaries below its first
   order value, so blocks are consecutive ranges of the order and rows equal
   in the first order column stay together;
4. the window runs per ``(key, block)``, and a small per-``(key, block)``
   summary carries totals (or the first and last row) to later blocks.

Without hot keys this is a plain window partitioned by key. The result always
equals a window partitioned by key over the whole input.

Order expressions are ascending; write a descending boolean as its negation.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

BLOCK = "_blk"
KEY = "_key"
ROWS_PER_BLOCK_CONF = "eventide.sequence.rowsPerBlock"
DEFAULT_ROWS_PER_BLOCK = 2_000_000
MOST_BOUNDARIES = 1_000_000  # held by the driver; beyond it, blocks get larger

_LOCAL = {"count": F.count, "sum": F.sum, "max": F.max, "min": F.min}
_MERGE = {"count": F.sum, "sum": F.sum, "max": F.max, "min": F.min}


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _sortable_number(c: Column, dtype: T.DataType) -> Column:
    if isinstance(dtype, (T.TimestampType, T.TimestampNTZType)):
        return F.unix_micros(c.cast("timestamp")).cast("double")
    if isinstance(dtype, T.DateType):
        return F.unix_date(c).cast("double")
    if isinstance(dtype, T.BooleanType):
        return c.cast("int").cast("double")
    return c.cast("double")


@dataclass
class Blocked:
    """Rows tagged with ``_key`` and ``_blk``; ``split`` tells if any key was split."""

    df: DataFrame
    split: bool


def plan_blocks(df: DataFrame, keys: Sequence[str], order: Sequence[str | Column],
                rows_per_block: int | None = None) -> Blocked:
    """Tag rows with their key struct and block number (see module docs).

    Runs two small jobs: the per-key counts of hot keys and, when there are
    any, their boundaries.
    """
    if BLOCK in df.columns:
        return Blocked(df, True)
    spark = df.sparkSession
    limit = rows_per_block or int(spark.conf.get(ROWS_PER_BLOCK_CONF, str(DEFAULT_ROWS_PER_BLOCK)))
    key = F.struct(*[F.col(k) for k in keys]) if keys else F.struct(F.lit(0).alias("k"))
    keyed = df.withColumn(KEY, key)
    first = _col(order[0])
    first_type = keyed.select(first.alias("_o")).schema["_o"].dataType
    keyed = keyed.withColumn("_ord", _sortable_number(first, first_type))

    hot = keyed.groupBy(KEY).agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > limit).collect()
    if not hot:
        return Blocked(keyed.drop("_ord").withColumn(BLOCK, F.lit(0)), False)

    limit = max(limit, -(-sum(r["_n"] for r in hot) // MOST_BOUNDARIES))
    sizes = [(r[KEY], -(-r["_n"] // limit)) for r in hot]
    most = max(n for _, n in sizes)
    if most < 2:
        return Blocked(keyed.drop("_ord").withColumn(BLOCK, F.lit(0)), False)
    key_type = keyed.schema[KEY].dataType
    hot_df = spark.createDataFrame(sizes, T.StructType([T.StructField(KEY, key_type), T.StructField("_blocks", T.IntegerType())]))
    # Quantiles for the busiest key; the others take every few of them, as many as their own rows need.
    fractions = [i / most for i in range(1, most)]
    own = F.transform(F.sequence(F.lit(1), F.col("_blocks") - 1),
                      lambda i: F.element_at("_bounds", F.greatest(F.round(i * most / F.col("_blocks")).cast("int"), F.lit(1))))
    bounds = (keyed.join(F.broadcast(hot_df.where("_blocks > 1")), KEY)
              .groupBy(KEY, "_blocks").agg(F.percentile_approx("_ord", fractions, 10 * most).alias("_bounds"))
              .select(KEY, own.alias("_bounds")).collect())
    bounds_df = spark.createDataFrame(
        [(r[KEY], sorted(set(b for b in r["_bounds"] or [] if b is not None))) for r in bounds],
        T.StructType([T.StructField(KEY, key_type), T.StructField("_bounds", T.ArrayType(T.DoubleType()))]))
    tagged = (keyed.join(F.broadcast(bounds_df), KEY, "left")
              .withColumn(BLOCK, F.coalesce(
                  F.size(F.filter(F.col("_bounds"), lambda b: b < F.col("_ord"))), F.lit(0)))
              .drop("_bounds", "_ord"))
    return Blocked(tagged, True)


def _carry_join(local: DataFrame, carry: DataFrame) -> DataFrame:
    carry = carry.withColumnRenamed(BLOCK, "_cblk").withColumnRenamed(KEY, "_ckey")
    cond = (local[KEY] == carry["_ckey"]) & (local[BLOCK] == carry["_cblk"])
    return local.join(carry, cond, "left").drop("_cblk", "_ckey")


def running_aggregates(df: DataFrame, keys: Sequence[str], order: Sequence[str | Column],
                       aggs: Mapping[str, tuple[str, Column | None]], *,
                       frame: str = "rows", exclusive: bool = False,
                       rows_per_block: int | None = None, keep_blocks: bool = False) -> DataFrame:
    """Add running aggregates per key in ascending ``order``.

    ``aggs`` maps an output column to ``(kind, expression)`` with kind one of
    count, sum, max, min (count with expression None counts rows). With
    ``frame="rows"`` each row sees the rows before it and itself (only the rows
    before it when ``exclusive``); with ``frame="range"`` rows equal in every
    order expression also see each other.
    """
    if frame not in ("rows", "range"):
        raise ValueError("frame must be 'rows' or 'range'")
    if exclusive and frame != "rows":
        raise ValueError("exclusive running aggregates need frame='rows'")
    blocked = plan_blocks(df, keys, order, rows_per_block)
    w = Window.partitionBy(KEY, BLOCK).orderBy(*[_col(o) for o in order])
    if frame == "rows":
        w = w.rowsBetween(Window.unboundedPreceding, -1 if exclusive else Window.currentRow)
    else:
        w = w.rangeBetween(Window.unboundedPreceding, Window.currentRow)

    local_cols, total_cols, carry_cols = [], [], []
    wc = Window.partitionBy(KEY).orderBy(BLOCK).rowsBetween(Window.unboundedPreceding, -1)
    for name, (kind, expr) in aggs.items():
        e = F.lit(1) if expr is None else expr
        local_cols.append(_LOCAL[kind](e).over(w).alias(f"_loc_{name}"))
        total_cols.append(_LOCAL[kind](e).alias(f"_tot_{name}"))
        carry_cols.append(_MERGE[kind](F.col(f"_tot_{name}")).over(wc).alias(f"_car_{name}"))

    local = blocked.df.select("*", *local_cols)
    if blocked.split:
        carry = blocked.df.groupBy(KEY, BLOCK).agg(*total_cols).select(KEY, BLOCK, *carry_cols)
        out = _carry_join(local, carry)
    else:
        out = local.select("*", *[F.lit(None).alias(f"_car_{n}") for n in aggs])

    finals = []
    for name, (kind, _) in aggs.items():
        loc, car = F.col(f"_loc_{name}"), F.col(f"_car_{name}")
        if kind == "count":
            val = F.coalesce(car, F.lit(0)) + loc
        elif kind == "sum":
            val = F.when(car.isNull(), loc).when(loc.isNull(), car).otherwise(car + loc)
        elif kind == "max":
            val = F.coalesce(F.greatest(car, loc), loc) if blocked.split else loc
        else:
            val = F.coalesce(F.least(car, loc), loc) if blocked.split else loc
        finals.append(val.alias(name))
    drop = [c for c in out.columns if c.startswith(("_loc_", "_car_")) or c in aggs]
    out = out.select(*[c for c in out.columns if c not in drop], *finals)
    return out if keep_blocks else out.drop(BLOCK, KEY)


def neighbors(df: DataFrame, keys: Sequence[str], order: Sequence[str | Column],
              fields: Sequence[str], *, previous: str | None = "_prev",
              following: str | None = None, rows_per_block: int | None = None,
              keep_blocks: bool = False) -> DataFrame:
    """Add the previous and/or following row of the same key, as structs.

    The struct holds ``fields``; it is null for the first (last) row of a key.
    """
    blocked = plan_blocks(df, keys, order, rows_per_block)
    w = Window.partitionBy(KEY, BLOCK).orderBy(*[_col(o) for o in order])
    rec = F.struct(*[F.col(f) for f in fields])
    local = blocked.df.select("*", F.lag(rec).over(w).alias("_lprev"),
                              F.lead(rec).over(w).alias("_lnext"))
    if blocked.split:
        first_last = Window.partitionBy(KEY, BLOCK).orderBy(*[_col(o) for o in order]).rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing)
        edges = (blocked.df.select(KEY, BLOCK, F.first(rec).over(first_last).alias("_first"),
                                   F.last(rec).over(first_last).alias("_last"))
                 .dropDuplicates([KEY, BLOCK]))
        wc = Window.partitionBy(KEY).orderBy(BLOCK)
        carry = edges.select(KEY, BLOCK, F.lag("_last").over(wc).alias("_cprev"),
                             F.lead("_first").over(wc).alias("_cnext"))
        out = _carry_join(local, carry)
    else:
        out = local.withColumn("_cprev", F.lit(None)).withColumn("_cnext", F.lit(None))
    if previous:
        out = out.withColumn(previous, F.when(F.col("_lprev").isNull(), F.col("_cprev"))
                             .otherwise(F.col("_lprev")))
    if following:
        out = out.withColumn(following, F.when(F.col("_lnext").isNull(), F.col("_cnext"))
                             .otherwise(F.col("_lnext")))
    out = out.drop("_lprev", "_lnext", "_cprev", "_cnext")
    return out if keep_blocks else out.drop(BLOCK, KEY)


def arrival_tiebreak() -> Column:
    """A last sort key that tells exact copies apart.

    Taken right after a file scan it is stable when a task is re-run, because
    the same split yields the same rows in the same order.
    """
    return F.monotonically_increasing_id()
