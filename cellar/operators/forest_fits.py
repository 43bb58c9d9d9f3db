"""Random forests of several settings, grown in common passes over the rows.

A search over forest settings fits many forests to the same rows.  All random
choices here depend only on the seed, the row's key, the tree and the node.  So a
forest of ten trees is the beginning of one of forty, a shallow forest is the upper
part of a deep one, and growing the largest trees once gives every forest exactly
as it would grow alone.

Each level of all trees takes one pass.  Tasks count their rows by node, feature,
bin and class; Spark brings the counts of each node together and picks its best
split, and only the splits reach the driver.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from math import ceil, exp, factorial, sqrt

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellar.operators.features import fit_scaling
from cellar.operators.logistic_fits import few_partitions

# Rows whose bins are counted at once: many more than a tree has nodes, few enough for a core's cache.
BLOCK_ROWS = 1 << 16
# Cells per feature in which values are counted to find the edges of bins.
GRID_CELLS = 1 << 16
# Counts and node numbers grow with two to the power of the depth.
MAX_DEPTH = 12
# How often a bootstrap resample holds a row, for each of 65,536 equally likely draws.
TIMES_DRAWN = np.searchsorted(np.cumsum([exp(-1) / factorial(k) for k in range(12)]), (np.arange(1 << 16) + 0.5) / (1 << 16)).astype(np.uint8)


@dataclass
class Binning:
    """Scale of each feature and the upper edges of its bins, on scaled values."""

    features: list[str]
    std: np.ndarray
    edges: list[np.ndarray]

    def bins(self, columns: list[np.ndarray]) -> np.ndarray:
        """Bins row by row, all features of a row side by side."""
        scaled = (x / s if s else np.zeros(len(x)) for x, s in zip(columns, self.std, strict=True))
        return np.stack([np.searchsorted(e, x).astype(np.uint8) for e, x in zip(self.edges, scaled, strict=True)], axis=1)


@dataclass
class Forests:
    """Trees shared by forests of several settings: (depth, number of trees).

    ``feature`` and ``last_left`` hold, for each level, the split of every tree and
    node: rows in bins up to ``last_left`` go to node 2k of the next level, others to
    2k + 1.  Rows in a leaf always go left.  ``shares`` holds, for each depth, the
    class shares by tree and node reached at that depth.
    """

    settings: list[tuple[int, int]]
    binning: Binning
    feature: list[np.ndarray]
    last_left: list[np.ndarray]
    shares: dict[int, np.ndarray]


def _large_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[list[np.ndarray]]:
    """The columns of about ``BLOCK_ROWS`` rows at a time."""
    held, n_rows = [], 0
    for batch in batches:
        held.append(batch)
        n_rows += batch.num_rows
        if n_rows >= BLOCK_ROWS:
            yield [c.to_numpy() for c in pa.Table.from_batches(held).columns]
            held, n_rows = [], 0
    if n_rows:
        yield [c.to_numpy() for c in pa.Table.from_batches(held).columns]


def _ordered(x: np.ndarray) -> np.ndarray:
    """Whole numbers in the order of the floating-point numbers ``x``."""
    bits = (x + 0.0).view(np.int64)
    return bits ^ ((bits >> 63) & np.iinfo(np.int64).max)


def _bin_edges(rows: DataFrame, features: list[str], n_bins: int) -> list[np.ndarray]:
    """Upper edges of all bins but the last: between all values of a feature with few, else at evenly spread quantiles.

    Rows are counted on a grid whose cells are narrower for smaller numbers, so single
    extreme values do no harm and the result does not depend on partitions.
    """
    ends = rows.agg(*(f(c).cast("double") for f in (F.min, F.max) for c in features)).first()
    low, high = _ordered(np.array(ends)).reshape(2, -1)
    step = (high - low).view(np.uint64) // GRID_CELLS + 1

    def tally(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros((len(features), GRID_CELLS), np.int64)
        for columns in _large_batches(batches):
            for j, x in enumerate(columns):
                cells = (_ordered(x) - low[j]).view(np.uint64) // step[j]
                counts[j] += np.bincount(cells.astype(np.int64), minlength=GRID_CELLS)
        feature, cell = np.nonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(x) for x in (feature, cell, counts[feature, cell])], ["feature", "cell", "n"])

    numbers = few_partitions(rows).select(*(F.col(c).cast("double") for c in features))
    tallied = numbers.mapInArrow(tally, "feature long, cell long, n long").groupBy("feature", "cell").agg(F.sum("n").alias("n"))
    found = np.stack([c.to_numpy() for c in tallied.toArrow().columns])
    feature, cell, n = found[:, np.lexsort(found[1::-1])]
    edges = []
    for j in range(len(features)):
        cells, up_to = cell[feature == j], n[feature == j].cumsum()
        if len(cells) > n_bins:
            cells = cells[np.unique([*np.searchsorted(up_to, up_to[-1] * np.arange(1, n_bins) / n_bins), len(cells) - 1])]
        last = low[j] + ((cells[:-1] + 1).astype(np.uint64) * step[j] - 1).view(np.int64)
        edges.append((last ^ ((last >> 63) & np.iinfo(np.int64).max)).view(float))
    return edges


def _blocks(rows: DataFrame, binning: Binning, label: str, key: str, seed: int) -> DataFrame:
    """Bins, classes and a random number per row, packed so that each pass reads them fast."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for *x, y, draw in _large_batches(batches):
            packed = binning.bins(x), y.astype(np.uint8), draw
            yield pa.RecordBatch.from_arrays([pa.array([values.tobytes()], pa.binary()) for values in packed], ["bins", "classes", "draws"])

    numbers = few_partitions(rows).select(*(F.col(c).cast("double") for c in binning.features), label, F.xxhash64(F.lit(f"bootstrap:{seed}"), key))
    return numbers.mapInArrow(pack, "bins binary, classes binary, draws binary")


def _times_drawn(draws: np.ndarray, group: int) -> np.ndarray:
    """How often the resamples of trees 4 * ``group`` to 4 * ``group`` + 3 hold each row: (row, tree)."""
    x = draws + np.uint64((group + 1) * 0x9E3779B97F4A7C15 % (1 << 64))
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        x = (x ^ (x >> np.uint64(shift))) * np.uint64(factor)
    return TIMES_DRAWN[(x ^ (x >> np.uint64(31))).view(np.uint16).reshape(-1, 4)]


def _next_node(bins: np.ndarray, start: np.ndarray, node: np.ndarray, feature: np.ndarray, last_left: np.ndarray) -> np.ndarray:
    """The node each row reaches one level further down; its bins begin at ``start``."""
    return 2 * node + (bins[start + feature[node]] > last_left[node])


SPLIT = "tree int, node int, whole array<bigint>, tried int, last_left int, left array<bigint>"


def _best_split(counts: pa.Table, shape: tuple[int, int, int]) -> pa.Table:
    """The split of one node after which the classes are least mixed, from what each task counted."""
    total = sum(np.frombuffer(c.as_buffer(), np.int64) for c in counts["counts"]).reshape(shape)
    whole = total[0].sum(axis=0)
    left = total.cumsum(axis=1)[:, :-1]

    def purity(n: np.ndarray) -> np.ndarray:
        return (n.astype(float) ** 2).sum(axis=-1) / np.maximum(n.sum(axis=-1), 1)

    gain = purity(left) + purity(whole - left) - purity(whole)
    tried, last_left = np.unravel_index(gain.argmax(), gain.shape)
    # Differences below this come from rounding.
    splits = gain.max() > 1e-12 * whole.sum()
    found = [int(tried), int(last_left), left[tried, last_left].tolist()] if splits else [None] * 3
    row = [counts["tree"][0].as_py(), counts["node"][0].as_py(), whole.tolist(), *found]
    number, numbers = pa.int32(), pa.list_(pa.int64())
    types = [number, number, numbers, number, number, numbers]
    names = ["tree", "node", "whole", "tried", "last_left", "left"]
    return pa.Table.from_arrays([pa.array([v], t) for v, t in zip(row, types, strict=True)], names)


def _splits(
    blocks: DataFrame,
    feature: list[np.ndarray],
    last_left: list[np.ndarray],
    tried: np.ndarray,
    is_open: np.ndarray,
    shape: tuple[int, int, int],
) -> list:
    """The best split of every open node of a level among the features ``tried`` there: (tree, feature, node).

    ``shape`` holds the numbers of features tried, bins and classes.
    """
    n_tried, n_bins, n_classes = shape
    trees, n_nodes = np.flatnonzero(is_open.any(axis=1)), is_open.shape[1]

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros((len(trees), n_tried, n_nodes * n_bins * n_classes))
        for batch in batches:
            for packed in zip(*batch.columns, strict=True):
                bins, classes, draws = (np.frombuffer(x.as_buffer(), kind) for x, kind in zip(packed, (np.uint8, np.uint8, np.uint64), strict=True))
                starts, cell_of_bin = np.arange(len(classes)) * (len(bins) // len(classes)), bins.astype(np.int64) * n_classes
                group = None
                for tree, of_tree in zip(trees, counts, strict=True):
                    if group != tree // 4:
                        group = tree // 4
                        times = _times_drawn(draws, int(group))
                    drawn = np.flatnonzero(times[:, tree % 4])
                    weight, start, node = times[drawn, tree % 4].astype(float), starts[drawn], np.zeros(len(drawn), np.int64)
                    for f, last in zip(feature, last_left, strict=True):
                        node = _next_node(bins, start, node, f[tree], last[tree])
                    cell = node * (n_bins * n_classes) + classes[drawn]
                    for k in range(n_tried):
                        of_tree[k] += np.bincount(cell + cell_of_bin[start + tried[tree, k][node]], weight, of_tree.shape[1])
        if not counts.any():
            return
        for tree, of_tree in zip(trees, counts, strict=True):
            nodes = np.flatnonzero(is_open[tree])
            found = of_tree.reshape(n_tried, n_nodes, -1)[:, nodes].astype(np.int64)
            packed = pa.array([found[:, k].tobytes() for k in range(len(nodes))], pa.binary())
            columns = [pa.array(np.full(len(nodes), tree), pa.int32()), pa.array(nodes, pa.int32()), packed]
            yield pa.RecordBatch.from_arrays(columns, ["tree", "node", "counts"])

    counted = blocks.mapInArrow(count, "tree int, node int, counts binary")
    return counted.groupBy("tree", "node").applyInArrow(lambda of_node: _best_split(of_node, shape), SPLIT).collect()


def _pruned_shares(splits: list[np.ndarray], counts: list[np.ndarray], depth: int) -> np.ndarray:
    """Class shares by tree and node at ``depth``, where the trees end; leaves of one node that give the same class are joined."""
    is_leaf = [np.ones(counts[depth].shape[:2], bool)]
    for level in reversed(range(depth)):
        best, below = counts[level + 1].argmax(axis=2), is_leaf[0]
        joined = below[:, ::2] & below[:, 1::2] & (best[:, ::2] == best[:, 1::2])
        is_leaf.insert(0, joined | ~splits[level])
    reached, ended = counts[0], is_leaf[0]
    for level in range(1, depth + 1):
        reached, ended = (np.repeat(x, 2, axis=1) for x in (reached, ended))
        reached = np.where(ended[:, :, None], reached, counts[level])
        ended = ended | is_leaf[level]
    return reached / np.maximum(reached.sum(axis=2, keepdims=True), 1)


def grow_forests(rows: DataFrame, features: list[str], key: str, classifiers: list[RandomForestClassifier]) -> Forests:
    """The forests that ``classifiers`` describe, which differ in depth and number of trees only.

    Features are divided by their sample standard deviation.  ``key`` tells rows
    apart.  ``rows`` should be cached; their bins are cached too while the trees grow.
    """
    common = {(c.getLabelCol(), c.getMaxBins(), c.getSeed(), c.getImpurity(), c.getFeatureSubsetStrategy()) for c in classifiers}
    if len(common) != 1 or not common <= {(*c[:3], "gini", "sqrt") for c in common}:
        raise ValueError("forests grown together need the same label, bins and seed, Gini impurity and the square root of the features")
    ((label, n_bins, seed, *_),) = common
    settings = [(c.getMaxDepth(), c.getNumTrees()) for c in classifiers]
    if max(settings)[0] > MAX_DEPTH or not 2 <= n_bins <= 256:
        raise ValueError(f"at most {MAX_DEPTH} levels and 2 to 256 bins are possible")
    y = F.col(label)
    top, n_wrong = rows.agg(F.max(y), F.count_if(y.isNull() | (y < 0) | (y > 255) | (y != F.floor(y)))).first()
    if top is None or n_wrong:
        raise ValueError("labels must be whole numbers from 0 to 255" if n_wrong else "there are no rows to fit")
    std = fit_scaling(rows, features).stages[-1].std.toArray()
    binning = Binning(features, std, [e / s if s else np.zeros(0) for e, s in zip(_bin_edges(rows, features, n_bins), std, strict=True)])

    n_trees, n_tried, n_classes = max(n for _, n in settings), ceil(sqrt(len(features))), int(top) + 1
    depths = np.array([max(depth for depth, n in settings if n > tree) for tree in range(n_trees)])
    feature, last_left, splits, counts = [], [], [], [np.zeros((n_trees, 1, n_classes), np.int64)]
    is_open = np.ones((n_trees, 1), bool)
    blocks = _blocks(rows, binning, label, key, seed).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        for level in range(depths.max()):
            n_nodes = 1 << level
            is_open &= (depths > level)[:, None]
            # Filled tree by tree, so that more trees do not change the choices of the first ones.
            order = np.random.default_rng([seed, level]).random((n_trees, n_nodes, len(features))).argsort(axis=2)
            tried = np.ascontiguousarray(order[:, :, :n_tried].transpose(0, 2, 1))
            at, last = np.zeros((n_trees, n_nodes), np.int64), np.full((n_trees, n_nodes), 255, np.uint8)
            # Without a split, all rows go left.
            below = np.stack([counts[level], np.zeros_like(counts[level])], axis=2)
            found = _splits(blocks, feature, last_left, tried, is_open, (n_tried, n_bins, n_classes)) if is_open.any() else []
            split = np.zeros((n_trees, n_nodes), bool)
            for r in found:
                place = r["tree"], r["node"]
                counts[level][place] = r["whole"]
                below[place] = r["whole"], [0] * n_classes
                if r["left"] is not None:
                    split[place], at[place], last[place] = True, tried[r["tree"], r["tried"], r["node"]], r["last_left"]
                    below[place] = r["left"], np.subtract(r["whole"], r["left"])
            feature.append(at)
            last_left.append(last)
            splits.append(split)
            counts.append(below.reshape(n_trees, 2 * n_nodes, n_classes))
            is_open = np.repeat(split, 2, axis=1) & ((counts[-1] > 0).sum(axis=2) > 1)
    finally:
        blocks.unpersist()
    return Forests(settings, binning, feature, last_left, {depth: _pruned_shares(splits, counts, depth) for depth, _ in settings})


def confusion_by_forest(rows: DataFrame, label: str, forests: Forests) -> DataFrame:
    """Rows by (candidate, label, prediction); candidates are numbered in the order of the forests' settings."""
    n_trees, n_classes = max(n for _, n in forests.settings), next(iter(forests.shares.values())).shape[2]
    names = ["candidate", "label", "prediction", "n_rows"]

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for *x, y in _large_batches(batches):
            bins, cells = forests.binning.bins(x).ravel(), []
            start = np.arange(len(y)) * len(x)
            votes = {depth: np.zeros((len(y), n_classes)) for depth in forests.shares}
            for tree in range(n_trees):
                node = np.zeros(len(y), np.int64)
                for level in range(max(depth for depth, n in forests.settings if n > tree)):
                    node = _next_node(bins, start, node, forests.feature[level][tree], forests.last_left[level][tree])
                    if level + 1 in votes:
                        votes[level + 1] += forests.shares[level + 1][tree][node]
                for candidate, (depth, n) in enumerate(forests.settings):
                    if n == tree + 1:
                        pairs, n_rows = np.unique(y.astype(np.int64) * n_classes + votes[depth].argmax(axis=1), return_counts=True)
                        cells += [(candidate, *divmod(int(pair), n_classes), int(m)) for pair, m in zip(pairs, n_rows, strict=True)]
            types = [pa.int32()] * 3 + [pa.int64()]
            yield pa.RecordBatch.from_arrays([pa.array(v, t) for v, t in zip(zip(*cells, strict=True), types, strict=True)], names)

    packed = few_partitions(rows).select(*(F.col(c).cast("double") for c in forests.binning.features), label)
    cells = packed.mapInArrow(count, "candidate int, label int, prediction int, n_rows bigint")
    return cells.groupBy(*names[:3]).agg(F.sum("n_rows").alias("n_rows"))
