"""Logistic regression on a table of any size, with gradients that stay on the executors.

MLlib sends the gradient of every step to Spark's driver: one number per bucket, some hundred
times a fit. Here it stays where it was summed. Whatever L-BFGS computes is a sum of multiples of
the start and the gradients so far, so the driver steers by such multiples alone: it holds
each vector as coordinates on an orthonormal basis, to which every gradient adds one
vector that only executors hold. The model is the same: features scaled to unit deviation, no penalty.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from textsieve.operators.groupfit import minimise

#: Fewer rows aren't worth a partition of their own.
PART_ROWS = 10_000
_BLOCK = "labels binary, sizes binary, buckets binary, amounts binary"
_Block = tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]


def _pack(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each batch as one row of arrays."""
    for batch in batches:
        labels, indices, values = batch.columns
        arrays = labels.to_numpy(), indices.value_lengths().to_numpy(), indices.flatten().to_numpy(), values.flatten().to_numpy()
        kinds = (np.float64, np.int32, np.int32, np.float64)
        yield pa.RecordBatch.from_arrays(
            [pa.array([a.astype(k).tobytes()], pa.binary()) for a, k in zip(arrays, kinds, strict=True)], ["labels", "sizes", "buckets", "amounts"]
        )


def _unpack(block: tuple) -> _Block:
    """Labels, and each entry's row, bucket and amount."""
    labels, sizes, buckets, amounts = (np.frombuffer(b, k) for b, k in zip(block, (np.float64, np.int32, np.int32, np.float64), strict=True))
    return labels, np.repeat(np.arange(len(sizes)), sizes), buckets, amounts


def _sums(part: int, blocks: Iterable[tuple], width: int) -> Iterator[tuple]:
    """A partition's number, in a list, its rows, rows of class 1, and each bucket's sum and sum of squares; nothing without rows."""
    n, ones, total, squares = 0, 0.0, np.zeros(width), np.zeros(width)
    for _, block in blocks:
        labels, _, buckets, amounts = _unpack(block)
        n, ones = n + len(labels), ones + labels.sum()
        total += np.bincount(buckets, amounts, width)
        squares += np.bincount(buckets, amounts**2, width)
    if n:
        yield 0, ([part], n, ones, total, squares)


def _columns(sums: Iterable[tuple]) -> Iterator[tuple]:
    """Partitions with rows, rows, rows of class 1, and the buckets that vary, with their scale and scaled mean."""
    parts, *numbers = zip(*(s for _, s in sums), strict=True)
    n, ones, total, squares = map(sum, numbers)
    spread = np.sqrt(np.maximum(squares - total**2 / n, 0) / (n - 1))
    varied = np.flatnonzero(spread > 1e-12)
    scale = 1 / spread[varied]
    yield [p for part in parts for p in part], n, ones, varied, scale, total[varied] / n * scale


def _model(held: Iterable[tuple], x: np.ndarray, width: int) -> tuple[np.ndarray, float]:
    """Coefficients and intercept at coordinates ``x``, from the columns followed by the basis."""
    held = iter(held)
    *_, varied, scale, mean = next(held)
    weights = np.zeros(len(scale) + 1)
    weights[-1] = x[0]
    for share, (_, _, unit) in zip(x[1:], held, strict=True):
        weights += share * unit
    coefficients = np.zeros(width)
    coefficients[varied] = weights[:-1] * scale
    return coefficients, float(weights[-1] - mean @ weights[:-1])


def _gradient(items: Iterable[tuple], width: int) -> Iterator[tuple]:
    """Loss and gradient over blocks, which come after the model to judge."""
    items = iter(items)
    model = next(items, None)
    if model is None:
        return
    _, (coefficients, intercept) = model
    loss, off_all, gradient = 0.0, 0.0, np.zeros(width)
    for _, block in items:
        labels, row, buckets, amounts = _unpack(block)
        margin = np.bincount(row, amounts * coefficients[buckets], len(labels)) + intercept
        loss += (np.logaddexp(0, margin) - labels * margin).sum()
        off = np.exp(-np.logaddexp(0, -margin)) - labels
        off_all += off.sum()
        gradient += np.bincount(buckets, amounts * off[row], width)
    yield 0, (loss, off_all, gradient)


def _new_unit(items: Iterable[tuple]) -> Iterator[tuple]:
    """Loss, the gradient's coordinates, and the part of it that is new, as a unit vector.

    ``items`` are the columns, the gradients of all partitions with rows, and the basis.
    """
    items = iter(items)
    parts, n, _, varied, scale, mean = next(items)
    loss, off, gradient = (sum(x) for x in zip(*(next(items)[1] for _ in parts), strict=True))
    rest, units = np.append(gradient[varied] * scale - mean * off, off) / n, [unit for _, _, unit in items]
    coordinates = np.zeros(len(units) + 2)
    coordinates[0], rest[-1] = rest[-1], 0.0
    # The second pass takes out what rounding left in the first.
    for _ in range(2):
        for i, unit in enumerate(units, 1):
            share = unit @ rest
            coordinates[i] += share
            rest -= share * unit
    coordinates[-1] = length = np.linalg.norm(rest)
    yield loss / n, coordinates, rest / length if length else rest


def fit_logistic(rows: DataFrame, width: int, max_iter: int) -> tuple[np.ndarray, float]:
    """Coefficients and intercept for ``rows`` (label 0 or 1, both present, and features, a sparse vector of ``width``)."""
    sc, vector = rows.sparkSession.sparkContext, F.unwrap_udt("features")
    parts = min(sc.defaultParallelism, 1 + rows.count() // PART_ROWS)
    packed = rows.select(F.col("label").cast("double"), vector["indices"].alias("indices"), vector["values"].alias("values")).mapInArrow(_pack, _BLOCK)
    data = packed.rdd.mapPartitionsWithIndex(lambda p, blocks: ((p + i, tuple(map(bytes, b))) for i, b in enumerate(blocks)))
    data = data.partitionBy(parts, int).persist(StorageLevel.MEMORY_AND_DISK)

    def clean(done: RDD) -> None:
        """Remove the shuffle files behind ``done``, which would else pile up until Spark's driver collects its garbage."""
        done._jrdd.rdd().cleanShuffleDependencies(False)

    def kept(made: RDD) -> RDD:
        """In the checkpoint folder too, so that no step depends on all steps before it."""
        made.persist(StorageLevel.MEMORY_AND_DISK).checkpoint()
        return made

    sums = data.mapPartitionsWithIndex(lambda p, blocks: _sums(p, blocks, width)).partitionBy(1, int)
    held = [kept(sums.mapPartitions(_columns, preservesPartitioning=True))]
    used, n, ones = held[0].map(lambda c: c[:3]).first()
    seen: list[tuple] = []

    def objective(x: np.ndarray) -> tuple[float, np.ndarray]:
        if seen and np.array_equal(seen[0], x):
            return seen[1:]
        at = x[: len(held)].copy()

        def sent(basis: Iterable[tuple]) -> Iterator[tuple]:
            model = _model(basis, at, width)
            return ((p, model) for p in used)

        models = sc.union(held).mapPartitions(sent).partitionBy(parts, int)
        gradients = sc.union([models, data]).mapPartitions(lambda items: _gradient(items, width)).partitionBy(1, int)
        made = kept(sc.union([held[0], gradients, *held[1:]]).mapPartitions(_new_unit, preservesPartitioning=True))
        value, coordinates = made.map(lambda m: m[:2]).first()
        held.append(made)
        clean(gradients)
        seen[:] = x, value, np.append(coordinates, np.zeros(len(x) - len(coordinates)))
        return seen[1:]

    # A step of the search takes 20 gradients at most.
    start = np.zeros(21 * max_iter + 3)
    start[0] = np.log(ones / (n - ones))
    try:
        x = minimise(objective, start, max_iter)[: len(held)]
        return sc.union(held).mapPartitions(lambda basis: [_model(basis, x, width)]).first()
    finally:
        for stored in (data, *held):
            stored.unpersist()
        clean(data)
