"""Choose documents that read like a target sample, by importance resampling.

Two hashed n-gram models are counted, one over documents known to be good and
one over all text.  The log ratio of an n-gram's probabilities under both says
how much it speaks for the target.  A document's importance rests on two such
figures: the mean over its word pairs (its general style) and the mean over its
least fitting words (so that a few foul passages are not hidden by a long clean
text).  Gumbel noise on the log importance makes the top k a sample without
replacement.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cellar.llm.staging import staged
from cellar.llm.words import ngrams, slices, word_hashes
from cellar.sources.tables import read_table

# Buckets of the single-word and of the word-pair model.
BUCKETS = (1 << 20, 1 << 16)
PSEUDO_COUNT = 0.5

# At most so many target documents are used; half of them fit the model, half set k.
TARGET_DOCUMENTS = 20_000

# Share of the target documents that lies inside the top k.
TARGET_SHARE = 0.99

# Share of a document's words that counts as its least fitting ones.
LEAST_SHARE = 0.02

# Log importance of one standard deviation, against Gumbel noise of scale 1.
SHARPNESS = 8.0


def count_ngrams(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Buckets of both models with their counts in all and in target documents."""
    counts = [np.zeros((2, n), np.int64) for n in BUCKETS]
    for batch in batches:
        for part, words, bounds in slices(batch, "words"):
            target = part.column("target").to_numpy(zero_copy_only=False).astype(bool)
            for k, n in enumerate(BUCKETS):
                grams, rows = ngrams(words, bounds, k + 1)
                bucket = (grams % np.uint64(n)).astype(np.int64)
                counts[k][0] += np.bincount(bucket, minlength=n)
                counts[k][1] += np.bincount(bucket[target[rows]], minlength=n)
    for k, (every, target) in enumerate(counts):
        seen = np.flatnonzero(every)
        yield pa.record_batch(
            [pa.array(np.full(len(seen), k, np.int32)), pa.array(seen.astype(np.int32)), pa.array(every[seen]), pa.array(target[seen])],
            ["model", "bucket", "n_all", "n_target"],
        )


def log_ratios(docs: DataFrame) -> list[np.ndarray]:
    """Per model and bucket, ln of its probability in target documents over that in all.

    ``docs`` has words and target.  The result has a fixed size (``BUCKETS``).
    """
    counted = docs.mapInArrow(count_ngrams, "model int, bucket int, n_all long, n_target long")
    table = counted.groupBy("model", "bucket").agg(F.sum("n_all").alias("n_all"), F.sum("n_target").alias("n_target")).toArrow()
    model, bucket, every, target = (table.column(k).to_numpy() for k in range(4))
    ratios = []
    for k, n in enumerate(BUCKETS):
        own = model == k
        logs = []
        for values in (target, every):
            filled = np.full(n, PSEUDO_COUNT)
            filled[bucket[own]] += values[own]
            logs.append(np.log(filled / filled.sum()))
        ratios.append((logs[0] - logs[1]).astype(np.float32))
    return ratios


def evidence(ratios: list[np.ndarray], words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Mean ratio of the least fitting words and of the word pairs; NaN for rows without words."""
    least, style = [], []
    batch = pa.record_batch([words], ["words"])
    for part, flat, bounds in slices(batch, "words"):
        single = ratios[0][(flat % np.uint64(BUCKETS[0])).astype(np.int64)]
        for start, stop in zip(bounds[:-1], bounds[1:], strict=True):
            own = single[start:stop]
            n = max(1, int(len(own) * LEAST_SHARE))
            least.append(np.partition(own, n - 1)[:n].mean() if len(own) else np.nan)
        pairs, rows = ngrams(flat, bounds, 2)
        sums = np.bincount(rows, ratios[1][(pairs % np.uint64(BUCKETS[1])).astype(np.int64)], part.num_rows)
        counts = np.bincount(rows, minlength=part.num_rows)
        style.append(np.where(counts > 0, sums / np.maximum(counts, 1), np.nan))
    return np.array(least), np.concatenate([*style, np.empty(0)])


def gumbel(doc_id: Column, seed: int) -> Column:
    """Standard Gumbel noise that depends only on the document and the seed."""
    u = (F.shiftrightunsigned(F.xxhash64(doc_id, F.lit(seed)), 12) + F.lit(0.5)) / F.lit(float(2**52))
    return -F.log(-F.log(u))


def resample(docs: DataFrame, targets: DataFrame, seed: int = 0) -> DataFrame:
    """The chosen rows of ``docs`` as ``document``, with log_importance and sample_key.

    ``targets`` lists the doc_id of good documents; of these, the
    ``TARGET_DOCUMENTS`` with the smallest hashes are used.  The sample is the
    top k by log importance plus Gumbel noise, where k is the rank that
    ``TARGET_SHARE`` of the held-out targets reach.

    Documents without words are never chosen.  Without any target document all
    others are.  Repeated rows are judged alike.
    """
    order = F.xxhash64("doc_id")
    known = targets.where("doc_id IS NOT NULL").select("doc_id").distinct().orderBy(order).limit(TARGET_DOCUMENTS)
    known = F.broadcast(known.select(F.col("doc_id").alias("target_id"), (F.pmod(order, F.lit(2)) == 0).alias("fits")))
    texts = docs.select("doc_id", "text")
    marked = texts.join(known, texts.doc_id == known.target_id, "left")
    ratios = docs.sparkSession.sparkContext.broadcast(
        log_ratios(marked.select(word_hashes(F.col("text")).alias("words"), F.coalesce("fits", F.lit(False)).alias("target")))
    )

    @F.arrow_udf("struct<least:double,style:double>")
    def judge(words: pa.Array) -> pa.Array:
        columns = [pa.array(figure.astype(np.float64), from_pandas=True) for figure in evidence(ratios.value, words)]
        return pa.StructArray.from_arrays(columns, ["least", "style"])

    # Declared non-deterministic so that Spark does not run it again in a pushed-down filter.
    judge = judge.asNondeterministic()
    held = staged(
        texts.join(known, texts.doc_id == known.target_id)
        .select("doc_id", "fits", judge(word_hashes(F.col("text"))).alias("figures"))
        .select("doc_id", "fits", "figures.*"),
        "target_figures",
    )
    names = ("least", "style")
    usual = held.where("fits").agg(*(f(name).alias(f"{f.__name__}_{name}") for name in names for f in (F.mean, F.stddev))).first()

    def importance(figures: Column) -> Column:
        standard = [
            (figures[name] - (usual[f"mean_{name}"] or 0.0)) / (usual[f"stddev_{name}"] or 1.0) for name in names
        ]
        return F.lit(SHARPNESS) * F.least(*standard)

    keys = held.where("NOT fits").select(
        (importance(F.struct(*names)) + gumbel(F.col("doc_id"), seed)).alias("key")
    )
    last = keys.agg(F.percentile("key", F.lit(1 - TARGET_SHARE))).first()[0]
    judged = docs.select(F.struct("*").alias("document"), judge(word_hashes(F.col("text"))).alias("figures"))
    ranked = judged.select("document", importance(F.col("figures")).alias("log_importance")).select(
        "document", "log_importance", (F.col("log_importance") + gumbel(F.col("document.doc_id"), seed)).alias("sample_key")
    )
    return ranked.where(F.col("sample_key") >= (float("-inf") if last is None else last))


def clean_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """doc_id of the labelled documents of good quality that are not toxic."""
    return read_table(spark, tables_dir, "labels").where("quality = 1 AND toxic = 0").select("doc_id")


def resampled_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The documents chosen as resembling clean ones, with their importance."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    return resample(docs, clean_documents(spark, tables_dir)).select("document.doc_id", "log_importance", "sample_key")
