"""Reproducible row assignment: train/test splits, folds and nested subsets.

``DataFrame.randomSplit`` depends on partitioning and row order.  These
helpers draw a uniform number from a 64-bit hash of (purpose, seed, key), so a
row's assignment depends only on its key and the seed: the same rows land on
the same side under any partitioning, adding rows never moves existing ones,
and a different seed or purpose gives an independent assignment.  The hash
is a built-in expression, so the split costs nothing beyond a projection.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_SCALE = 1 << 40


def uniform(keys: list[str], purpose: str, seed: int) -> Column:
    """A number in [0, 1) determined by the key columns, purpose and seed."""
    h = F.xxhash64(F.lit(f"{purpose}:{seed}"), *[F.col(k) for k in keys])
    return F.pmod(h, F.lit(_SCALE)).cast("double") / float(_SCALE)


def with_split(df: DataFrame, keys: list[str], seed: int = 42, train_fraction: float = 0.7) -> DataFrame:
    """Adds ``is_train``: about ``train_fraction`` of the keys are True."""
    return df.withColumn("is_train", uniform(keys, "split", seed) < F.lit(train_fraction))


def with_folds(df: DataFrame, keys: list[str], num_folds: int, seed: int = 42) -> DataFrame:
    """Adds ``fold`` in 0..num_folds-1, independent of the train/test split."""
    fold = F.floor(uniform(keys, "fold", seed) * num_folds).cast("int")
    return df.withColumn("fold", fold)


def nested_subset(keys: list[str], fraction: float, seed: int = 42) -> Column:
    """True for about ``fraction`` of the keys; a smaller fraction's rows are
    always inside a larger one's."""
    return uniform(keys, "subset", seed) < F.lit(fraction)


def random_split(df: DataFrame, seed: int = 42, train_fraction: float = 0.7) -> tuple[DataFrame, DataFrame]:
    """Seeded random split for tables without a key.

    Unlike the keyed helpers above, the result depends on how the rows are
    partitioned and ordered; prefer ``with_split`` whenever rows have a key.
    """
    train, test = df.randomSplit([train_fraction, 1.0 - train_fraction], seed=seed)
    return train, test


# Groups with at least this share of all rows are dealt out one by one; there are at most 1 / LARGE_SHARE of them.
LARGE_SHARE = 0.005
PLACES = 4096


def with_group_split(df: DataFrame, group: str, seed: int = 42, train_fraction: float = 0.7) -> DataFrame:
    """Adds ``is_train``; all rows of a group are on one side.

    Large groups are dealt so that the small ones can make up the difference to
    ``train_fraction``.  Small groups lie in hashed order, and those up to the
    place where the training side is full belong to it, so its share is off by
    little more than one small group.  A group larger than the training side is all of it.
    """
    sizes = df.groupBy(group).agg(F.count(F.lit(1)).alias("n"))
    place = F.floor(uniform([group], "group", seed) * PLACES).cast("int")
    n_rows = df.count()
    large = sizes.where(F.col("n") >= n_rows * LARGE_SHARE).orderBy(F.desc("n"), group).collect()
    small = sizes.where(F.col("n") < n_rows * LARGE_SHARE).groupBy(place.alias("place")).agg(F.sum("n")).orderBy("place").collect()
    wanted = n_rows * train_fraction
    if large and large[0]["n"] > wanted:
        return df.withColumn("is_train", F.col(group).eqNullSafe(F.lit(large[0][group])))
    chosen = _nearest_sum([r["n"] for r in large], wanted, sum(n for _, n in small), n_rows)
    filled, limit = sum(large[k]["n"] for k in chosen), 0
    for at, n in small:
        if abs(filled + n - wanted) > abs(filled - wanted):
            break
        filled, limit = filled + n, at + 1
    large_ids = F.array(*(F.lit(r[group]) for r in large)).cast(f"array<{df.schema[group].dataType.simpleString()}>")
    train_ids = F.array(*(F.lit(large[k][group]) for k in chosen)).cast(f"array<{df.schema[group].dataType.simpleString()}>")
    in_train = F.when(F.array_contains(large_ids, F.col(group)), F.array_contains(train_ids, F.col(group))).otherwise(place < limit)
    return df.withColumn("is_train", in_train)


def _nearest_sum(sizes: list[int], wanted: float, fill: int, total: int) -> tuple[int, ...]:
    """Which sizes to take so that what is missing to ``wanted`` lies between 0 and ``fill``, or nearest to that.

    Sums are kept to a thousandth of ``total``.  Among equally good choices the
    one whose share of all sizes is nearest to the wanted share of all rows is taken.
    """
    sums: dict[int, tuple[int, tuple[int, ...]]] = {0: (0, ())}
    for k, size in enumerate(sizes):
        for reached, members in list(sums.values()):
            sums.setdefault((reached + size) * 1000 // total, (reached + size, (*members, k)))

    def cost(found: tuple[int, tuple[int, ...]]) -> tuple[float, float]:
        missing = wanted - found[0]
        return max(0.0, -missing, missing - fill), abs(found[0] - sum(sizes) * wanted / total)

    return min(sums.values(), key=cost)[1]
