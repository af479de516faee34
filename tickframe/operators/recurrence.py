"""Exponential smoothing recurrences as native, blocked window scans.

Several indicators (EMA, MACD signal, RSI's smoothed gains and losses, ATR)
follow the first-order linear recurrence

    s[seed] = seed value,   s[t] = (1 - a) * s[t-1] + a * x[t]   for t > seed.

Spark has no built-in exponential average, and pulling a whole series into
Python (``applyInPandas``) would put an unbounded group into one worker's
memory. Instead the recurrence is unrolled into sums that Spark's window
operator evaluates natively:

    s[t] = sum_{j <= t} b^(t-j) * y[j],   b = 1 - a,
    y[j] = 0 before the seed, the seed value at the seed row, a * x[j] after.

Rows are cut into blocks of ``L`` rows. Inside a block the running sum of
``b^-u * y`` (``u`` the row offset in the block) stays within double range
because ``L`` is chosen so that ``b^-L <= 1e12``; multiplying back by ``b^u``
gives the block-local value. The value carried into a block is the sum of
the previous blocks' end values, each damped by ``b^L`` per block; blocks
further back than ``M`` contribute less than ``1e-30`` relative and are left
out. Everything is a row-frame window, so it spills instead of failing on a
long series and never leaves the JVM.

A value is NULL before its visible row, and from the first row where an
input it uses is missing (NULL, which the callers use for NaN and +-inf)
onward: a recursive value never recovers from a bad input.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickframe.functions.numeric import is_finite

# b^-L stays below e^27.6 (about 1e12) inside a block.
_BLOCK_LOG_RANGE = 27.6
# Blocks further back than M add less than e^-69 (about 1e-30) relative.
_CARRY_LOG_CUTOFF = 69.0


@dataclass(frozen=True)
class Recurrence:
    """One smoothed series.

    out: output column. x: input column, NULL where invalid. alpha: weight of
    the new input. seed_row: 1-based row holding the seed. seed: column giving
    the seed value on that row. show_from: first row with a visible value.
    """

    out: str
    x: Column
    alpha: float
    seed_row: int
    seed: Column
    show_from: int


def block_length(alphas: list[float]) -> int:
    """Largest block length keeping every b^-L within range."""
    worst = max(-math.log(1.0 - a) for a in alphas)
    return int(max(8, min(4096, math.floor(_BLOCK_LOG_RANGE / worst))))


BLOCK, OFFSET = "_rec_block", "_rec_offset"


def with_blocks(df: DataFrame, rn: str, block_len: int) -> DataFrame:
    """Adds the block number and the offset in the block of each row."""
    r = F.col(rn)
    return df.withColumns({BLOCK: F.floor((r - 1) / block_len),
                           OFFSET: ((r - 1) % block_len).cast("int")})


def add_recurrences(
    df: DataFrame, specs: list[Recurrence], key: str, rn: str, time: str | None = None,
    block_len: int | None = None,
) -> DataFrame:
    """Adds one column per spec; ``rn`` is the 1-based row number within ``key``.

    ``time`` (when given) orders the rows. When ``block_len`` is given the
    caller has already added the block columns with :func:`with_blocks`, so
    several calls share them. Every window here orders by (block, time),
    which is the time order, so a single sort serves all of them.
    """
    if not specs:
        return df
    own_blocks = block_len is None
    L = block_length([s.alpha for s in specs]) if own_blocks else block_len
    blk, off = BLOCK, OFFSET
    order = [blk, time or rn]
    by_key = Window.partitionBy(key).orderBy(*order)
    # Sorted by (key, block, time) like by_key, so Spark keeps one sort order.
    by_block = Window.partitionBy(key, blk).orderBy(order[1])
    whole_block = by_block.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    running = by_key.rowsBetween(Window.unboundedPreceding, 0)
    in_block = by_block.rowsBetween(Window.unboundedPreceding, 0)

    r = F.col(rn)
    if own_blocks:
        df = with_blocks(df, rn, L)
    u = F.col(off)

    # Per spec: the unrolled input y and the block-weighted running sum.
    stage1 = {}
    for s in specs:
        y = (F.when(r < s.seed_row, F.lit(0.0))
             .when(r == s.seed_row, s.seed.cast("double"))
             .otherwise(F.lit(s.alpha) * s.x.cast("double")))
        stage1[f"_{s.out}_bad"] = ((r >= s.seed_row) & ~is_finite(y)).cast("int")
        stage1[f"_{s.out}_y"] = F.when(is_finite(y), y).otherwise(F.lit(0.0))
    df = df.withColumns(stage1)

    stage2 = {}
    for s in specs:
        beta = 1.0 - s.alpha
        w = F.pow(F.lit(beta), -u.cast("double"))
        stage2[f"_{s.out}_acc"] = F.sum(w * F.col(f"_{s.out}_y")).over(in_block)
    df = df.withColumns(stage2)

    # Block end values, then the carry gathered on each block's first row.
    df = df.withColumns({
        f"_{s.out}_end": F.when(
            u == L - 1, F.col(f"_{s.out}_acc") * F.lit((1.0 - s.alpha) ** (L - 1)))
        for s in specs
    })
    stage3 = {}
    for s in specs:
        beta = 1.0 - s.alpha
        m_blocks = max(1, math.ceil(_CARRY_LOG_CUTOFF / (L * -math.log(beta)))) + 1
        carry = F.lit(0.0)
        for m in range(1, m_blocks + 1):
            weight = beta ** (L * (m - 1))
            if weight == 0.0:
                break
            prev_end = F.lag(F.col(f"_{s.out}_end"), 1 + (m - 1) * L).over(by_key)
            carry = carry + F.lit(weight) * F.coalesce(prev_end, F.lit(0.0))
        stage3[f"_{s.out}_carry0"] = F.when(u == 0, carry)
        stage3[f"_{s.out}_poison"] = F.max(F.col(f"_{s.out}_bad")).over(running)
    df = df.withColumns(stage3)

    df = df.withColumns({
        f"_{s.out}_carry": F.max(F.col(f"_{s.out}_carry0")).over(whole_block)
        for s in specs
    })

    outputs = {}
    for s in specs:
        beta = 1.0 - s.alpha
        value = (F.col(f"_{s.out}_acc") * F.pow(F.lit(beta), u.cast("double"))
                 + F.pow(F.lit(beta), (u + 1).cast("double")) * F.col(f"_{s.out}_carry"))
        outputs[s.out] = F.when(
            (r >= s.show_from) & (F.col(f"_{s.out}_poison") == 0) & is_finite(value), value)
    df = df.withColumns(outputs)
    helpers = ([blk, off] if own_blocks else []) + [
        f"_{s.out}_{part}" for s in specs
        for part in ("bad", "y", "acc", "end", "carry0", "poison", "carry")
    ]
    return df.drop(*helpers)
