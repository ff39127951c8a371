"""Text models of many groups at once: each group is fitted whole within one task.

One MLlib fit takes dozens of Spark jobs, however few records it learns from.
Groups of bounded size are therefore fitted side by side within tasks, as the same
model: hashed counts times IDF, and unregularised logistic regression with an intercept,
fitted by L-BFGS on standardised features. Larger groups belong to ``model.fit``.
"""

from __future__ import annotations

import time
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

MEMORY, TOLERANCE = 10, 1e-6
#: What is kept of a group's model: an item per used bucket in ``buckets``, ``df`` and ``coefficients``, the scoring weight of
#: every bucket in ``w``, and the seconds that its fit took.
FITTED = (
    "list_key string, seconds double, docs bigint, buckets array<int>, df array<bigint>, coefficients array<double>, intercept double, "
    "w array<double>, tested array<struct<label:int,margin:double>>"
)
_Objective = Callable[[np.ndarray], tuple[float, np.ndarray]]


def _step(at: Callable[[float], tuple[float, float]], value: float, slope: float, step: float) -> float | None:
    """A step that meets the strong Wolfe conditions, or None. ``at`` gives value and slope after a step."""

    def good(t: float, v: float) -> bool:
        return v <= value + 1e-4 * t * slope

    def zoom(low: tuple, high: tuple) -> float | None:
        for _ in range(10):
            (lt, lv, ls), (rt, rv, rs) = sorted((low, high))
            d1 = ls + rs - 3 * (lv - rv) / (lt - rt)
            d2 = np.sqrt(d1 * d1 - ls * rs)
            t = rt - (rt - lt) * (rs + d2 - d1) / (rs - ls + 2 * d2)
            t = min(max(t, lt + 0.1 * (rt - lt)), lt + 0.9 * (rt - lt))
            v, s = at(t)
            if not good(t, v) or v >= low[1]:
                high = (t, v, s)
                continue
            if abs(s) <= 0.9 * abs(slope):
                return t
            if s * (high[0] - low[0]) >= 0:
                high = low
            low = (t, v, s)
        return None

    low, t = (0.0, value, slope), step
    for i in range(10):
        v, s = at(t)
        if not np.isfinite(v):
            t /= 2
            continue
        if not good(t, v) or (v >= low[1] and i):
            return zoom(low, (t, v, s))
        if abs(s) <= 0.9 * abs(slope):
            return t
        if s >= 0:
            return zoom((t, v, s), low)
        low, t = (t, v, s), t * 1.5
    return None


def minimise(objective: _Objective, x: np.ndarray, max_iter: int) -> np.ndarray:
    """L-BFGS with a cubic line search, from ``x``. Ends when the gradient or 20 values in a row hardly change."""
    value, grad = objective(x)
    first, values, pairs, failed = abs(value), [np.inf], [], False
    done = 0
    while done < max_iter and np.linalg.norm(grad) > max(TOLERANCE * abs(value), 1e-8):
        if len(values) > 1 and abs(value - max(values)) <= TOLERANCE * first:
            break
        way, shares = grad.copy(), []
        for s, y, sy in pairs:
            shares.append(s @ way / sy)
            way -= shares[-1] * y
        if pairs:
            way *= pairs[0][2] / (pairs[0][1] @ pairs[0][1])
        for (s, y, sy), share in zip(reversed(pairs), reversed(shares), strict=True):
            way += (share - y @ way / sy) * s
        way = -way

        def at(t: float, x=x, way=way) -> tuple[float, float]:
            v, g = objective(x + t * way)
            return v, g @ way

        slope = grad @ way
        t = _step(at, value, slope, 1.0 if done else 1 / np.linalg.norm(way)) if slope <= 0 else None
        if t is None or t * np.linalg.norm(grad) < 1e-10:
            if failed:
                break
            # Start anew from the gradient, once.
            pairs, failed = [], True
            continue
        new = x + t * way
        value, new_grad = objective(new)
        s, y = new - x, new_grad - grad
        pairs = [(s, y, s @ y), *pairs][:MEMORY]
        x, grad, failed, done = new, new_grad, False, done + 1
        values = [*values, value][-20:]
    return x


def fit_logistic(row: np.ndarray, column: np.ndarray, value: np.ndarray, labels: np.ndarray, width: int, max_iter: int) -> tuple[np.ndarray, float]:
    """Coefficients and intercept of a logistic regression on the sparse matrix of ``value`` at (``row``, ``column``)."""
    n, ones = len(labels), int(labels.sum())
    if not 0 < ones < n:
        # One class alone is always right; without any row nothing is known.
        return np.zeros(width), 0.0 if not n else np.inf if ones else -np.inf
    mean = np.bincount(column, value, width) / n
    held = np.bincount(column, minlength=width)
    spread = np.sqrt((np.bincount(column, (value - mean[column]) ** 2, width) + (n - held) * mean**2) / (n - 1))
    scale = np.divide(1.0, spread, out=np.zeros(width), where=spread > 1e-12)
    value, mean = value * scale[column], mean * scale

    def objective(x: np.ndarray) -> tuple[float, np.ndarray]:
        w, margin = x[:-1], np.bincount(row, value * x[column], n)
        margin += x[-1] - mean @ w
        loss = (np.logaddexp(0, margin) - labels * margin).sum() / n
        off = np.exp(-np.logaddexp(0, -margin)) - labels
        return loss, np.append(np.bincount(column, value * off[row], width) - mean * off.sum(), off.sum()) / n

    x = minimise(objective, np.append(np.zeros(width), np.log(ones / (n - ones))), max_iter)
    return x[:-1] * scale, float(x[-1] - mean @ x[:-1])


def fit_groups(hashed: DataFrame, num_features: int, max_iter: int) -> DataFrame:
    """Fit one model per list_key of ``hashed`` (list_key, pos, label, in_train, indices, values), each within one task.

    Returns the columns of ``FITTED``. ``tested`` holds the label and margin of the records kept out of
    training, or of the first one that the model learned from where none were.
    """

    def fit(group: pa.Table) -> pa.Table:
        started, group = time.time(), group.sort_by("pos")
        indices, values = (group[c].combine_chunks() for c in ("indices", "values"))
        sizes = indices.value_lengths().to_numpy(zero_copy_only=False)
        row = np.repeat(np.arange(len(sizes)), sizes)
        bucket, count = indices.flatten().to_numpy(), values.flatten().to_numpy()
        labels, train = (group[c].to_numpy().astype(bool) for c in ("label", "in_train"))
        mine, docs = train[row], int(train.sum())
        used, column = np.unique(bucket[mine], return_inverse=True)
        df = np.bincount(column, minlength=len(used))
        idf = np.log((docs + 1) / (df + 1))
        place = np.cumsum(train) - 1
        coefficients, intercept = fit_logistic(place[row[mine]], column, count[mine] * idf[column], labels[train].astype(float), len(used), max_iter)
        w = np.zeros(num_features)
        w[used] = idf * coefficients
        margins = np.bincount(row, count * w[bucket], len(sizes)) + intercept
        tested = np.flatnonzero(~train) if docs < len(train) else np.arange(1)
        rows = [{"label": int(labels[i]), "margin": float(margins[i])} for i in tested]
        out = {
            "list_key": [group["list_key"][0].as_py()], "seconds": [time.time() - started], "docs": [docs], "buckets": [used.astype(np.int32)], "df": [df],
            "coefficients": [coefficients], "intercept": [intercept], "w": [w], "tested": [rows],
        }
        return pa.table(out, schema=_FITTED_ARROW)

    return hashed.groupBy("list_key").applyInArrow(fit, FITTED)


_FITTED_ARROW = pa.schema(
    [
        ("list_key", pa.string()), ("seconds", pa.float64()), ("docs", pa.int64()), ("buckets", pa.list_(pa.int32())), ("df", pa.list_(pa.int64())),
        ("coefficients", pa.list_(pa.float64())), ("intercept", pa.float64()), ("w", pa.list_(pa.float64())),
        ("tested", pa.list_(pa.struct([("label", pa.int32()), ("margin", pa.float64())]))),
    ]
)
