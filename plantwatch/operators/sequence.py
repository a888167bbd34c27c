"""Ordered-sequence helpers that stay balanced when one key is huge.

Topic positions (offsets) are unique within a partition, so cutting them into
fixed-size blocks bounds the rows any window task holds: a window runs per
(key, block), and a small per-block summary carries values across block
borders.  This replaces one window over a whole topic partition, which would
put a hot partition into a single task.
"""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_BLOCK = 1 << 16


def _with_block(df: DataFrame, pos: str, block: int) -> DataFrame:
    return df.withColumn("_blk", F.floor(F.col(pos) / F.lit(block)).cast("long"))


def lag_by_position(
    df: DataFrame,
    keys: Sequence[str],
    pos: str,
    cols: Sequence[str],
    block: int = DEFAULT_BLOCK,
) -> DataFrame:
    """Add ``prev_<col>`` holding each column at the next lower ``pos`` of the key.

    ``pos`` must be an integer unique within ``keys`` (such as an offset in a
    topic partition); gaps in it are fine.
    """
    keys = list(keys)
    b = _with_block(df, pos, block)
    in_block = Window.partitionBy(*keys, "_blk").orderBy(pos)
    out = b
    for c in cols:
        out = out.withColumn(f"_in_{c}", F.lag(c).over(in_block))
    out = out.withColumn("_first_in_block", F.row_number().over(in_block) == 1)

    last = b.groupBy(*keys, "_blk").agg(
        *[F.max_by(c, F.col(pos)).alias(f"_last_{c}") for c in cols]
    )
    by_block = Window.partitionBy(*keys).orderBy("_blk")
    carry = last.select(
        *keys, "_blk", *[F.lag(f"_last_{c}").over(by_block).alias(f"_carry_{c}") for c in cols]
    )
    out = out.join(carry, [*keys, "_blk"], "left")
    for c in cols:
        out = out.withColumn(
            f"prev_{c}",
            F.when(F.col("_first_in_block"), F.col(f"_carry_{c}")).otherwise(F.col(f"_in_{c}")),
        )
    drop = ["_blk", "_first_in_block"] + [f"_in_{c}" for c in cols] + [f"_carry_{c}" for c in cols]
    return out.drop(*drop)


def max_before_position(
    df: DataFrame,
    keys: Sequence[str],
    pos: str,
    col: str,
    out_col: str,
    block: int = DEFAULT_BLOCK,
) -> DataFrame:
    """Add ``out_col``: the greatest ``col`` among rows of the key at lower ``pos``."""
    keys = list(keys)
    b = _with_block(df, pos, block)
    in_block = (Window.partitionBy(*keys, "_blk").orderBy(pos)
                .rowsBetween(Window.unboundedPreceding, -1))
    out = b.withColumn("_in_max", F.max(col).over(in_block))
    per_block = b.groupBy(*keys, "_blk").agg(F.max(col).alias("_blk_max"))
    earlier = (Window.partitionBy(*keys).orderBy("_blk")
               .rowsBetween(Window.unboundedPreceding, -1))
    carry = per_block.select(*keys, "_blk", F.max("_blk_max").over(earlier).alias("_carry_max"))
    out = out.join(carry, [*keys, "_blk"], "left")
    return out.withColumn(out_col, F.greatest("_in_max", "_carry_max")).drop(
        "_blk", "_in_max", "_carry_max")
