"""Approximate nearest neighbours by largest inner product, with an adaptive scan of dimensions.

Vectors are dealt to lists by their nearest centroid.  Each list knows its widest
angle and its longest vector, and a query probes every list that could hold a
vector with the score that a sample promises it.  In a list, rotated vectors are
read in blocks of columns.  After each block a hypothesis test on the partial
products abandons the candidates that are unlikely to reach that score; the rest
are scored exactly on the original vectors.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cellar.llm.staging import staged
from cellar.sources.tables import read_table

NEIGHBOURS = 20
# The number of lists grows with the square root of the table, between these limits.
MIN_LISTS, MAX_LISTS = 16, 4096

# Vectors, smallest hashes first, that fit the centroids (so many for each) and promise each query a score.
SAMPLE = 4096
SAMPLE_OF_LIST = 16
# The promised score is that of a few places further down, so that a neighbour abandoned by mistake leaves no gap.
SPARE = 5

# Vectors of a list that one task scans; larger lists are divided.
BLOCK_VECTORS = 8192

# Shares of the columns after which candidates are tested, and the test's strictness in standard deviations.
TEST_AT = (0.25, 0.5, 0.75)
STRICTNESS = 3.0

FOUND = "query_id long, vec_id long, score double"


def usable(embedding: Column) -> Column:
    """Neither NULL nor zero, and every component a finite number."""
    finite = F.forall(embedding, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return embedding.isNotNull() & finite & F.exists(embedding, lambda x: x != 0)


def rotation(dimensions: int) -> np.ndarray:
    turned, _ = np.linalg.qr(np.random.default_rng(0).normal(size=(dimensions, dimensions)))
    return turned


def centroids(sample: np.ndarray, lists: int, turns: int = 10) -> np.ndarray:
    """Directions that k-means finds in the sample."""
    unit = sample / np.linalg.norm(sample, axis=1, keepdims=True)
    centres = unit[:lists].copy()
    for _ in range(turns):
        nearest = (unit @ centres.T).argmax(axis=1)
        sums = np.zeros_like(centres)
        np.add.at(sums, nearest, unit)
        length = np.linalg.norm(sums, axis=1, keepdims=True)
        centres = np.where(length > 0, sums / np.maximum(length, 1e-12), centres)
    return centres


def matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    return column.flatten().to_numpy().reshape(len(column), -1).astype(np.float64)


def best(query_ids: np.ndarray, vec_ids: np.ndarray, scores: np.ndarray) -> pa.Table:
    """Each query's nearest, ties to the smaller vec_id."""
    order = np.lexsort((vec_ids, -scores, query_ids))
    query_ids, vec_ids, scores = query_ids[order], vec_ids[order], scores[order]
    new = np.r_[True, query_ids[1:] != query_ids[:-1]] if len(order) else np.zeros(0, bool)
    starts = np.flatnonzero(new)
    place = np.arange(len(order)) - np.repeat(starts, np.diff(np.r_[starts, len(order)]))
    near = place < NEIGHBOURS
    return pa.table({"query_id": query_ids[near], "vec_id": vec_ids[near], "score": scores[near]})


def exact_scores(queries: np.ndarray, vectors: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Inner products of the pairs; equal vectors get equal scores wherever they lie."""
    scores = np.empty(len(left))
    for at in range(0, len(left), 100_000):
        part = slice(at, at + 100_000)
        scores[part] = np.sum(queries[left[part]] * vectors[right[part]], axis=1)
    return scores


def adaptive_scan(queries: np.ndarray, least: np.ndarray, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Pairs (query, vector) that may have an inner product of ``least`` or more."""
    size = vectors.shape[1]
    turn = rotation(size)
    q, x = (queries @ turn).astype(np.float32), (vectors @ turn).astype(np.float32)
    lengths = np.linalg.norm(q, axis=1)[:, None] * np.linalg.norm(x, axis=1)[None, :]
    stops = [0, *sorted({max(1, round(size * share)) for share in TEST_AT}), size]
    partial = np.zeros(lengths.shape, np.float32)
    rows, columns = None, None
    for start, stop in zip(stops[:-1], stops[1:], strict=True):
        if rows is None:
            partial += q[:, start:stop] @ x[:, start:stop].T
        else:
            partial += np.einsum("ij,ij->i", q[rows, start:stop], x[columns, start:stop])
        wanted = least[:, None] if rows is None else least[rows]
        # A random share of the columns estimates the whole product with this standard deviation at most.
        doubt = STRICTNESS * np.sqrt(2 * (1 - stop / size) / stop) + 1e-5
        alive = partial * (size / stop) + doubt * lengths >= wanted
        if rows is not None:
            rows, columns, partial, lengths = rows[alive], columns[alive], partial[alive], lengths[alive]
        elif stop == size or alive.mean() < 0.1:
            rows, columns = np.nonzero(alive)
            partial, lengths = partial[alive], lengths[alive]
    return rows, columns


def best_possible(cosines: np.ndarray, widest: np.ndarray, longest: np.ndarray) -> np.ndarray:
    """The highest score that a query of length 1 can reach in each list.

    ``cosines`` are those of the query with the centroids; ``widest`` is the
    smallest cosine of a list's vectors with its centroid, ``longest`` their greatest length.
    """
    apart = np.arccos(np.clip(cosines, -1, 1)) - np.arccos(np.clip(widest, -1, 1))
    return longest * np.maximum(np.cos(np.maximum(apart, 0)), 0) + 1e-9 * longest


def search_block(vectors: pa.Table, probes: pa.Table) -> pa.Table:
    if not vectors.num_rows or not probes.num_rows:
        return best(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0))
    x, vec_ids = matrix(vectors["embedding"]), vectors["vec_id"].to_numpy()
    found = []
    for at in range(0, probes.num_rows, 512):
        part = probes.slice(at, 512)
        q, query_ids = matrix(part["embedding"]), part["query_id"].to_numpy()
        left, right = adaptive_scan(q, part["least"].to_numpy(), x)
        other = query_ids[left] != vec_ids[right]
        left, right = left[other], right[other]
        found.append(best(query_ids[left], vec_ids[right], exact_scores(q, x, left, right)))
    return pa.concat_tables(found)


def nearest_neighbours(vectors: DataFrame, queries: DataFrame) -> DataFrame:
    """query_id, rank, vec_id and score of each query's nearest vectors.

    Both tables have vec_id and embedding.  A query's own vec_id is no
    candidate.  Vectors that are NULL, zero, not finite, without an id or not of the
    commonest length take no part.  Repeated vec_ids count once, with their
    best score; a query given twice is asked once.  Ties go to the smaller vec_id.
    """
    spark = vectors.sparkSession
    valid = vectors.select("vec_id", "embedding").where(usable(F.col("embedding")) & F.col("vec_id").isNotNull())
    common = valid.groupBy(F.size("embedding").alias("size")).count().orderBy(F.desc("count"), "size").first()
    if common is None:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    valid = valid.where(F.size("embedding") == common["size"])
    n_lists = min(MAX_LISTS, max(MIN_LISTS, int(valid.count() ** 0.5 / 2)))
    sample = valid.orderBy(F.xxhash64("vec_id"), "embedding").limit(max(SAMPLE, SAMPLE_OF_LIST * n_lists)).toArrow()
    fitted = centroids(matrix(sample["embedding"]), n_lists)
    first, first_ids = matrix(sample["embedding"].slice(0, SAMPLE)), sample["vec_id"].slice(0, SAMPLE).to_numpy()

    def deal(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = matrix(batch["embedding"])
            products, length = x @ fitted.T, np.linalg.norm(x, axis=1)
            nearest = products.argmax(axis=1).astype(np.int32)
            cosine = products[np.arange(len(x)), nearest] / length
            yield pa.record_batch(
                [*batch.columns, *map(pa.array, (nearest, cosine, length))], ["vec_id", "embedding", "list", "cosine", "length"]
            )

    element = valid.schema["embedding"].dataType.simpleString()
    dealt = staged(valid.mapInArrow(deal, f"vec_id long, embedding {element}, list int, cosine double, length double"), "vector_lists")
    blocks = dealt.groupBy("list").agg(
        F.ceil(F.count(F.lit(1)) / BLOCK_VECTORS).cast("int").alias("blocks"), F.min("cosine").alias("widest"), F.max("length").alias("longest")
    )
    blocks = F.broadcast(staged(blocks, "list_blocks"))  # one row per list
    used = blocks.toArrow()
    lists, widest, longest = (used[name].to_numpy() for name in ("list", "widest", "longest"))
    index = spark.sparkContext.broadcast((first, first_ids, fitted[lists]))

    def probe(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """The score that each query has for sure, and the lists that may hold vectors with it."""
        first, first_ids, centres = index.value
        place = NEIGHBOURS + SPARE
        for whole in batches:
            for at in range(0, whole.num_rows, 512):
                batch = whole.slice(at, 512)
                q, ids = matrix(batch["embedding"]), batch["vec_id"].to_numpy()
                scores = q @ first.T
                scores[ids[:, None] == first_ids[None, :]] = -np.inf
                least = np.full(len(q), -np.inf) if scores.shape[1] < place else -np.partition(-scores, place - 1, axis=1)[:, place - 1]
                length = np.linalg.norm(q, axis=1, keepdims=True)
                may_hold = best_possible(q @ centres.T / length, widest, longest) * length >= least[:, None]
                may_hold |= least[:, None] <= 0
                probed = pa.array([lists[row].tolist() for row in may_hold], pa.list_(pa.int32()))
                yield pa.record_batch([*batch.columns, pa.array(least), probed], ["query_id", "embedding", "least", "lists"])

    asked = queries.where(usable(F.col("embedding")) & F.col("vec_id").isNotNull() & (F.size("embedding") == common["size"]))
    asked = asked.groupBy("vec_id").agg(F.min("embedding").alias("embedding"))
    probing = asked.mapInArrow(probe, f"query_id long, embedding {element}, least double, lists array<int>")
    blocks = blocks.select("list", "blocks")
    stored = (
        dealt.select("vec_id", "embedding", "list")
        .join(blocks, "list")
        .withColumn("block", F.pmod(F.xxhash64("vec_id"), "blocks").cast("int"))
        .drop("blocks")
    )
    probes = (
        probing.select("query_id", "embedding", "least", F.explode("lists").alias("list"))
        .join(blocks, "list")
        .withColumn("block", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .drop("blocks")
    )
    scanned = stored.groupBy("list", "block").cogroup(probes.groupBy("list", "block")).applyInArrow(search_block, FOUND)
    found = scanned.groupBy("query_id", "vec_id").agg(F.max("score").alias("score"))
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= NEIGHBOURS).select("query_id", "rank", "vec_id", "score")


def embedding_neighbours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Nearest neighbours, among all embeddings, of every twentieth one."""
    vectors = read_table(spark, tables_dir, "embeddings")
    return nearest_neighbours(vectors, vectors.where("vec_id % 20 = 0"))
