"""Reproducible train/test split and the empty-test fallback.

``randomSplit`` depends on partitioning, so the same seed gives different rows
on different clusters. Here each row's side is a pure function of the seed and
the row's content: ``u`` is the low 53 bits of ``xxhash64(seed, content...)``
scaled to [0, 1), and a row trains when ``u < 1 - test_size``. Identical rows
share a side and no shuffle is needed.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_MANTISSA = (1 << 53) - 1


def check_test_size(test_size: float) -> float:
    """Reject a test share outside [0, 1); return the train share."""
    if not (0.0 <= float(test_size) < 1.0):
        raise ValueError(f"test share must be in [0, 1), got {test_size}")
    return max(0.0, min(1.0, 1.0 - float(test_size)))


def split_draw(content: Sequence[str], seed: int):
    """Uniform [0, 1) number that depends only on the seed and the content columns."""
    h = F.xxhash64(F.lit(int(seed)), *[F.col(c) for c in content])
    return h.bitwiseAND(F.lit(_MANTISSA)).cast("double") / F.lit(float(1 << 53))


def assign_side(df: DataFrame, content: Sequence[str], test_size: float, seed: int = 42, out: str = "side") -> DataFrame:
    """Add ``side`` = 'train' or 'test'."""
    train_share = check_test_size(test_size)
    return df.withColumn(out, F.when(split_draw(content, seed) < F.lit(train_share), "train").otherwise("test"))


def with_fallback(sided: DataFrame, order: Sequence[str], side: str = "side") -> tuple[DataFrame, bool]:
    """Train and evaluation rows, falling back to one training row when the test side is empty.

    Returns a frame with boolean ``in_train`` and ``in_test`` plus whether the
    fallback applied. The fallback row is the first training row by ``order``;
    it stays in training as well.
    """
    has_test = not sided.where(F.col(side) == "test").limit(1).isEmpty()
    base = sided.withColumn("in_train", F.col(side) == "train").withColumn("in_test", F.col(side) == "test")
    if has_test:
        return base, False
    first = sided.where(F.col(side) == "train").select(*order).orderBy(*order).limit(1)
    pick = first.withColumn("_pick", F.lit(True))
    marked = base.join(pick, list(order), "left").withColumn("in_test", F.coalesce(F.col("_pick"), F.lit(False)))
    return marked.drop("_pick"), True
