"""Many logistic models fitted in common passes over the rows.

Cross-validation and backtests fit the same classifier on many overlapping parts
of one table.  Here a pass over the rows serves all fits at once, and each fit
takes Newton steps, which need about ten passes where a first-order optimiser
needs a hundred or more.  Tasks reduce their rows to sums of fixed size (loss,
gradient and curvature); Spark adds these up, and only the totals of a few
thousand numbers per fit reach the driver.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cellar.functions.scoring import LogisticParams

# Few enough rows that the products of their features stay in a core's cache.
CHUNK_ROWS = 1024
# A class that a fit never saw has this margin.
NEVER = -1e9
# A fit is done when its next step would lower the mean loss by less than this.
ENOUGH = 1e-10


@dataclass(frozen=True)
class Penalty:
    """Strength and L1 share of the penalty on the coefficients of scaled features."""

    reg_param: float = 0.0
    elastic_net: float = 0.0


def few_partitions(df: DataFrame) -> DataFrame:
    """The rows in at most three partitions per core, for jobs that pass over them many times."""
    return df.coalesce(3 * df.sparkSession.sparkContext.defaultParallelism)


def _blocks(rows: DataFrame) -> DataFrame:
    """The rows as blocks of numbers, which tasks read much faster than single values, pass after pass.

    The features and the label come first in ``rows``, then one boolean per part.
    """
    n_parts = sum(kind == "boolean" for _, kind in rows.dtypes)

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            columns = [c.to_numpy(zero_copy_only=False) for c in batch.columns]
            numbers, members = np.stack(columns[:-n_parts]).astype(float), np.stack(columns[-n_parts:]).astype(np.uint8)
            starts = range(0, batch.num_rows, CHUNK_ROWS)
            packed = [pa.array([x[:, at : at + CHUNK_ROWS].tobytes() for at in starts], pa.binary()) for x in (numbers, members)]
            yield pa.RecordBatch.from_arrays([pa.array([min(CHUNK_ROWS, batch.num_rows - at) for at in starts], pa.int32()), *packed], names)

    names = ["n_rows", "numbers", "members"]
    return rows.mapInArrow(pack, "n_rows int, numbers binary, members binary")


def _sums(blocks: DataFrame, width: int, reduce_chunk: Callable[[np.ndarray, np.ndarray, np.ndarray], np.ndarray]) -> np.ndarray:
    """Sum over all rows of what ``reduce_chunk(features, label, members)`` gives: (fit, part, ``width``) numbers."""

    def reduce_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            for n_rows, numbers, members in zip(*batch.columns, strict=True):
                x = np.frombuffer(numbers.as_buffer()).reshape(-1, n_rows.as_py())
                part_of = np.frombuffer(members.as_buffer(), np.uint8).reshape(-1, n_rows.as_py())
                found = reduce_chunk(x[:-1], x[-1].astype(int), part_of.astype(float))
                total = found if total is None else total + found
        if total is not None:
            fits, parts, _ = total.shape
            values = pa.FixedSizeListArray.from_arrays(pa.array(total.ravel()), width).cast(pa.list_(pa.float64()))
            names = [np.repeat(np.arange(fits, dtype="int32"), parts), np.tile(np.arange(parts, dtype="int32"), fits)]
            yield pa.RecordBatch.from_arrays([*map(pa.array, names), values], ["fit", "part", "parts"])

    reduced = blocks.mapInArrow(reduce_rows, "fit int, part int, parts array<double>")
    added = reduced.groupBy("fit", "part").agg(F.array(*(F.sum(F.col("parts")[j]) for j in range(width))).alias("total")).collect()
    out = np.zeros((max(r["fit"] for r in added) + 1, max(r["part"] for r in added) + 1, width))
    for r in added:
        out[r["fit"], r["part"]] = r["total"]
    return out


def _moments(mean: np.ndarray, std: np.ndarray, n_classes: int) -> Callable:
    """Per fit: number of rows, sums and squares of the standardised features, rows per class."""

    def reduce_chunk(x: np.ndarray, y: np.ndarray, members: np.ndarray) -> np.ndarray:
        z = (x - mean[:, None]) / std[:, None]
        return (members @ np.vstack([np.ones((1, len(y))), z, z * z, np.arange(n_classes)[:, None] == y]).T)[:, None, :]

    return reduce_chunk


def _curvature(mean: np.ndarray, std: np.ndarray, classes: np.ndarray, fits: list[int], thetas: np.ndarray) -> Callable:
    """Per fit: loss, gradient per class, and curvature per pair of classes, at ``thetas``."""
    (a, b), (k, m) = np.triu_indices(len(mean) + 1), np.triu_indices(len(classes))
    same = np.flatnonzero(k == m)

    def reduce_chunk(x: np.ndarray, y: np.ndarray, members: np.ndarray) -> np.ndarray:
        z = np.vstack([np.ones((1, len(y))), (x - mean[:, None]) / std[:, None]])
        products, is_class = z[a] * z[b], (classes[:, None] == y).astype(float)
        out = np.zeros((len(fits), 1 + len(classes) + len(k), len(a)))
        for i, fit in enumerate(fits):
            weight = members[fit]
            margins = thetas[i] @ z
            margins -= margins.max(axis=0)
            p = np.exp(margins)
            total = p.sum(axis=0)
            p /= total
            weighted = p * weight
            out[i, 0, 0] = weight @ (np.log(total) - (margins * is_class).sum(axis=0))
            out[i, 1 : 1 + len(classes), : len(z)] = (weighted - is_class * weight) @ z.T
            pairs = -weighted[k] * p[m]
            pairs[same] += weighted
            out[i, 1 + len(classes) :] = pairs @ products.T
        return out

    return reduce_chunk


def _unpacked(sums: np.ndarray, n_classes: int, n_weights: int) -> tuple[float, np.ndarray, np.ndarray]:
    """Loss, gradient and symmetric curvature matrix from the sums of one fit."""
    (a, b), (k, m) = np.triu_indices(n_weights), np.triu_indices(n_classes)
    blocks = np.zeros((len(k), n_weights, n_weights))
    blocks[:, a, b] = blocks[:, b, a] = sums[1 + n_classes :]
    full = np.zeros((n_classes, n_weights, n_classes, n_weights))
    full[k, :, m, :] = full[m, :, k, :] = blocks
    size = n_classes * n_weights
    return sums[0, 0], sums[1 : 1 + n_classes, :n_weights].ravel(), full.reshape(size, size)


def _step(theta: np.ndarray, slope: np.ndarray, curve: np.ndarray, l1: np.ndarray, l2: np.ndarray, n_classes: int) -> np.ndarray:
    """The step to the lowest point of the quadratic approximation plus the penalty."""
    slope, curve = slope + l2 * theta, curve + np.diag(l2)
    if not l1.any():
        return np.linalg.lstsq(curve, -slope, rcond=1e-12)[0]
    # With an L1 penalty, one coordinate after the other moves to its own lowest point.
    step, diagonal = np.zeros_like(theta), np.diag(curve)
    free = np.flatnonzero(diagonal > 1e-14)
    # Raising all intercepts alike changes nothing, so that of one class stays.
    free = free[free != next((i for i in free if i % (len(theta) // n_classes) == 0), -1)]
    for _ in range(1000):
        moved = 0.0
        for i in free:
            at = theta[i] + step[i]
            aim = at - slope[i] / diagonal[i]
            change = np.sign(aim) * max(abs(aim) - l1[i] / diagonal[i], 0.0) - at
            if change:
                step[i] += change
                slope += curve[i] * change
                moved = max(moved, change * change * diagonal[i])
        if moved < 1e-13:
            break
    return step


def fit_logistic_models(
    rows: DataFrame, features: list[str], label: str, parts: list[Column], penalties: list[Penalty] | None = None, max_iter: int = 100
) -> list[list[LogisticParams]]:
    """Multinomial logistic regression on every part of ``rows`` under every penalty.

    ``parts`` are conditions telling which rows a fit learns from.  Features are
    divided by their sample standard deviation within the part.  ``rows`` should be
    cached; while fitting, their numbers are cached once more in blocks.  Returns one list per part, in the order of ``penalties``.
    """
    penalties = penalties or [Penalty()]
    rows = few_partitions(rows)
    y = F.col(label)
    whole = rows.agg(
        F.max(y), F.count_if(y.isNull() | (y < 0) | (y != F.floor(y))), *(f(F.col(c)) for f in (F.avg, F.stddev_samp) for c in features)
    ).first()
    if whole[0] is None or whole[1]:
        raise ValueError("labels must be whole numbers from 0" if whole[1] else "there are no rows to fit")
    parts = [*parts, F.lit(True)]
    n, n_all = len(features), int(whole[0]) + 1
    mean, std = np.array(whole[2 : 2 + n], float), np.array([s or 1.0 for s in whole[2 + n :]], float)
    is_member = (F.coalesce(p, F.lit(False)).alias(f"part_{i}") for i, p in enumerate(parts))
    blocks = _blocks(rows.select(*(F.col(c).cast("double") for c in features), y.cast("double"), *is_member)).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        moments = _sums(blocks, 1 + 2 * n + n_all, _moments(mean, std, n_all))[:, 0]
        if not moments[:, 0].all():
            raise ValueError("a part has no rows to fit")
        count, sums, squares, per_class = np.split(moments, [1, 1 + n, 1 + 2 * n], axis=1)
        # Spread within each part, relative to that of all rows.
        spread = np.sqrt(np.maximum(squares - sums**2 / count, 0) / np.maximum(count - 1, 1))
        spread[spread < 1e-6] = 0.0  # constant within the part: takes no weight
        classes = np.flatnonzero(per_class.sum(axis=0))

        # The fits of a part lie side by side; each has a row of weights per class, the intercept first.
        part_of = np.repeat(np.arange(len(parts)), len(penalties))
        thetas = np.zeros((len(part_of), len(classes), n + 1))

        def descend(fits: list[int]) -> None:
            """Newton steps from ``thetas`` to the lowest loss plus penalty, halved where they lead up."""
            steps, losses = np.zeros_like(thetas), np.full(len(part_of), np.inf)
            for _ in range(max_iter):
                found = _sums(blocks, (n + 1) * (n + 2) // 2, _curvature(mean, std, classes, [int(part_of[i]) for i in fits], thetas[fits]))
                going = []
                for i, sums_of_fit in zip(fits, found, strict=True):
                    penalty, scale = penalties[i % len(penalties)], np.tile([0.0, *spread[part_of[i]]], len(classes))
                    l1 = penalty.reg_param * penalty.elastic_net * scale
                    l2 = penalty.reg_param * (1 - penalty.elastic_net) * scale**2
                    theta = thetas[i].ravel()
                    loss, slope, curve = (x / count[part_of[i], 0] for x in _unpacked(sums_of_fit, len(classes), n + 1))
                    loss += l1 @ abs(theta) + l2 @ theta**2 / 2
                    if loss > losses[i] + 1e-12:
                        steps[i] /= 2
                        thetas[i] -= steps[i]
                        if abs(steps[i]).max() > 1e-12:
                            going.append(i)
                        continue
                    losses[i] = loss
                    varies = np.tile([1.0, *(spread[part_of[i]] > 0)], len(classes))
                    slope, curve = slope * varies, curve * np.outer(varies, varies)
                    step = _step(theta, slope, curve, l1, l2, len(classes))
                    change = l1 @ (abs(theta + step) - abs(theta)) + l2 @ ((theta + step) ** 2 - theta**2) / 2
                    steps[i] = step.reshape(steps[i].shape)
                    thetas[i] += steps[i]
                    if -(slope @ step + step @ curve @ step / 2 + change) > ENOUGH:
                        going.append(i)
                fits = going
                if not fits:
                    break

        # The fits on all rows come first, because they are near those on most parts.
        seen = per_class[:, classes]
        first = list(range(len(part_of) - len(penalties), len(part_of)))
        thetas[first, :, 0] = np.log(seen[-1] / count[-1])
        descend(first)
        others = list(range(first[0]))
        for i in others:
            varies = np.array([1.0, *(spread[part_of[i]] > 0)])
            thetas[i] = thetas[first[i % len(penalties)]] * varies
            thetas[i, seen[part_of[i]] == 0] = [NEVER] + [0.0] * n
        if others:
            descend(others)
    finally:
        blocks.unpersist()

    def params(i: int) -> LogisticParams:
        weights, inner = np.zeros((n_all, n)), spread[part_of[i]]
        intercepts = np.full(n_all, NEVER)
        intercepts[classes] = thetas[i, :, 0] - thetas[i, :, 1:] @ (mean / std)
        weights[classes] = thetas[i, :, 1:] * inner
        return LogisticParams(i, list(features), [float(x) for x in std * inner], intercepts.tolist(), weights.tolist())

    fitted = [params(i) for i in others]
    return [fitted[i : i + len(penalties)] for i in range(0, len(fitted), len(penalties))]


def confusion_by_part(rows: DataFrame, label: str, part: str, models: dict[int, list[LogisticParams]]) -> DataFrame:
    """Rows by (``part``, candidate, label, prediction), each scored by all candidate models of its part."""
    features = next(iter(models.values()))[0].feature_names

    def weights(p: LogisticParams) -> tuple[np.ndarray, np.ndarray]:
        std = np.array(p.feature_std)
        return np.array(p.coefficients) / np.where(std > 0, std, np.inf), np.array(p.intercepts)[:, None]

    scorers = {k: [weights(p) for p in candidates] for k, candidates in models.items()}

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            *x, y, parts = (c.to_numpy(zero_copy_only=False) for c in batch.columns)
            x, cells = np.stack(x), []
            for k in np.unique(parts):
                held = parts == k
                for c, (w, b) in enumerate(scorers[int(k)]):
                    pairs, n = np.unique(np.stack([y[held].astype(int), (w @ x[:, held] + b).argmax(axis=0)]), axis=1, return_counts=True)
                    cells += [(int(k), c, *map(int, pair), int(m)) for pair, m in zip(pairs.T, n, strict=True)]
            if cells:
                types = [pa.int32()] * 4 + [pa.int64()]
                yield pa.RecordBatch.from_arrays([pa.array(v, t) for v, t in zip(zip(*cells, strict=True), types, strict=True)], names)

    names = [part, "candidate", "label", "prediction", "n_rows"]
    held_out = few_partitions(rows).where(F.col(part).isin(list(models)))
    packed = held_out.select(*(F.col(c).cast("double") for c in features), F.col(label), F.col(part).cast("int"))
    cells = packed.mapInArrow(count, f"`{part}` int, candidate int, label int, prediction int, n_rows bigint")
    return cells.groupBy(*names[:4]).agg(F.sum("n_rows").alias("n_rows"))
