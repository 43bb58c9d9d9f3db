"""Group documents whose texts are equal or nearly equal.

Texts are compared by their runs of five words.  ProbMinHash gives every
distinct run a Poisson process of arrivals whose rate is its weight; each
arrival falls on a random register, a register keeps the run that reached it
first, and a run stops as soon as its next arrival is too late for every
register.  Two texts agree in a register with a probability equal to their
weighted (probability) Jaccard similarity.  Bands of registers give candidate
buckets, and every link is verified on the whole texts.

Large buckets never produce all their pairs.  First, every member is compared
with one leader of its bucket, which joins nearly all true groups.  Buckets that
still hold several groups are then cut into bounded blocks, the largest group
apart from the rest: its members only need to meet the rest, so a huge group
with a few strays costs little more than its own size.  Such blocks are
compared by signature, and the texts of members with a likely partner in
another group are compared inside the same task, which returns only links that
join groups.  So every likely pair is settled, but none is written out.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cellar.llm.staging import staged
from cellar.llm.words import mixed, ngrams, slices, word_hashes
from cellar.sources.tables import read_table

RUN_WORDS = 5
SIMILARITY = 0.8
BANDS = 20
BAND_REGISTERS = 5
REGISTERS = BANDS * BAND_REGISTERS

# Cross-group pairs are verified from this share of equal registers: four standard deviations below SIMILARITY.
LIKELY = SIMILARITY - 4 * (SIMILARITY * (1 - SIMILARITY) / REGISTERS) ** 0.5

# Members of a bucket, and words of their texts, that make up one block on average.
BLOCK = 1024
BLOCK_WORDS = 2_000_000


def probminhash(runs: np.ndarray, rows: np.ndarray, n_rows: int, registers: int = REGISTERS) -> np.ndarray:
    """Signature (n_rows x registers) of weighted runs; rows without runs stay 0.

    A run's weight is 1 + ln of how often the row holds it.
    """
    _, first, counts = np.unique(runs ^ mixed(rows.astype(np.uint64), 7), return_index=True, return_counts=True)
    runs, rows, rate = runs[first], rows[first].astype(np.int64), 1 + np.log(counts)
    earliest = np.full(n_rows * registers, np.inf)
    owner = np.zeros(n_rows * registers, np.uint64)
    time, turn = np.zeros(len(runs)), 0
    while len(runs):
        turn += 1
        uniform = ((mixed(runs, 2 * turn) >> np.uint64(11)).astype(np.float64) + 0.5) / 2.0**53
        time = time - np.log(uniform) / rate
        slot = rows * registers + (mixed(runs, 2 * turn + 1) % np.uint64(registers)).astype(np.int64)
        np.minimum.at(earliest, slot, time)
        won = time == earliest[slot]
        owner[slot[won]] = runs[won]
        present, place = np.unique(rows, return_inverse=True)
        latest = earliest.reshape(n_rows, registers)[present].max(axis=1)
        alive = time < latest[place]
        runs, rows, rate, time = runs[alive], rows[alive], rate[alive], time[alive]
    return (owner >> np.uint64(32)).astype(np.uint32).view(np.int32).reshape(n_rows, registers)


def sign(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part, words, bounds in slices(batch, "words"):
            runs, rows = ngrams(words, bounds, RUN_WORDS)
            signature = probminhash(runs, rows, part.num_rows)
            column = pa.ListArray.from_arrays(
                np.arange(0, signature.size + 1, REGISTERS, dtype=np.int32), pa.array(signature.reshape(-1))
            )
            rest = part.drop_columns(["words"])
            yield pa.record_batch([*rest.columns, column], [*rest.schema.names, "signature"])


def overlaps(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Exact Jaccard similarity of the distinct runs of each pair of texts."""
    for batch in batches:
        for part, words, bounds in slices(batch, "words_a"):
            values = part.column("words_b")
            ends = values.offsets.to_numpy().astype(np.int64)
            keys = []
            for flat, at in ((words, bounds), (values.values.to_numpy()[ends[0] : ends[-1]].view(np.uint64), ends - ends[0])):
                runs, rows = ngrams(flat, at, RUN_WORDS)
                _, first = np.unique(runs ^ mixed(rows.astype(np.uint64), 7), return_index=True)
                keys.append((runs[first] ^ mixed(rows[first].astype(np.uint64), 7), rows[first]))
            (left, left_rows), (right, right_rows) = keys
            common = np.bincount(left_rows[np.isin(left, right, assume_unique=True)], minlength=part.num_rows)
            sizes = np.bincount(left_rows, minlength=part.num_rows) + np.bincount(right_rows, minlength=part.num_rows)
            similarity = common / np.maximum(sizes - common, 1)
            yield pa.record_batch([part.column("a"), part.column("b"), pa.array(similarity)], ["a", "b", "similarity"])


def verified(pairs: DataFrame, texts: DataFrame) -> DataFrame:
    """The pairs (a, b) of doc_ids whose texts reach the similarity."""
    left, right = texts.alias("left"), texts.alias("right")
    compared = (
        pairs.join(right, F.col("right.doc_id") == F.col("b"))
        .join(left, F.col("left.doc_id") == F.col("a"))
        .select("a", "b", word_hashes(F.col("left.text")).alias("words_a"), word_hashes(F.col("right.text")).alias("words_b"))
        .mapInArrow(overlaps, "a long, b long, similarity double")
    )
    return staged(compared.where(F.col("similarity") >= SIMILARITY).select("a", "b"), "verified_links")


def components(links: DataFrame) -> DataFrame:
    """doc_id and the smallest doc_id connected to it, for every end of a link (a, b).

    Each turn passes the smallest known label along the links and then jumps to
    that label's own label, so long chains need few turns.
    """
    both = staged(
        links.select(F.col("a").alias("from_id"), F.col("b").alias("to_id")).union(links.select("b", "a")), "links"
    )
    labels = staged(
        both.groupBy(F.col("from_id").alias("doc_id")).agg(F.min("to_id").alias("near"))
        .select("doc_id", F.least("doc_id", "near").alias("label")), "labels"
    )
    while True:
        heard = (
            both.join(labels, both.to_id == labels.doc_id).groupBy("from_id").agg(F.min("label").alias("heard"))
        )
        told = labels.join(heard, labels.doc_id == heard.from_id).select(
            "doc_id", F.col("label").alias("old"), F.least("label", "heard").alias("label")
        )
        jump = labels.select(F.col("doc_id").alias("via"), F.col("label").alias("further"))
        found = staged(
            told.join(jump, told.label == jump.via).select("doc_id", "old", F.least("label", "further").alias("label")), "labels"
        )
        labels = found.select("doc_id", "label")
        if found.where("old <> label").isEmpty():
            return labels


def likely_partners(block: pa.Table, groups: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Members of a pair of blocks with their likely partners in other groups.

    ``groups`` may change between two steps.  A pair that shares several buckets
    is only likely in that of its first common band.
    """
    side = block["side"].to_numpy()
    signature = block["signature"].combine_chunks().flatten().to_numpy().reshape(len(side), REGISTERS)
    band, place, one_block = block["band"][0].as_py(), np.arange(len(side)), side.min() == side.max()
    for i in np.flatnonzero(side == side.min()):
        others = np.flatnonzero((groups != groups[i]) & ((place > i) if one_block else (side > side[i])))
        same = signature[others] == signature[i]
        likely = same.mean(axis=1) >= LIKELY
        others, same = others[likely], same[likely]
        others = others[same.reshape(-1, BANDS, BAND_REGISTERS).all(axis=2).argmax(axis=1) == band]
        if len(others):
            yield i, others


def with_likely_partner(block: pa.Table) -> pa.Table:
    """The members that are in a likely pair between different groups."""
    chosen = np.zeros(block.num_rows, bool)
    for i, others in likely_partners(block, block["label"].to_numpy()):
        chosen[i] = chosen[others] = True
    return block.filter(pa.array(chosen))


def joining_links(block: pa.Table) -> pa.Table:
    """Links (a, b) of similarity ``SIMILARITY`` or more that join the groups of a pair of blocks, one for each join."""
    ids, groups = block["doc_id"].to_numpy(), block["label"].to_numpy().copy()
    texts = []
    for batch in block.select(["words"]).combine_chunks().to_batches():
        for part, words, bounds in slices(batch, "words"):
            runs, rows = ngrams(words, bounds, RUN_WORDS)
            order = np.argsort(rows, kind="stable")
            ends = np.searchsorted(rows[order], np.arange(1, part.num_rows))
            texts.extend(np.unique(own) for own in np.split(runs[order], ends))
    left, right = [], []
    for i, others in likely_partners(block, groups):
        for other in others:
            if groups[other] == groups[i]:
                continue
            common = len(np.intersect1d(texts[i], texts[other], assume_unique=True))
            if common >= SIMILARITY * (len(texts[i]) + len(texts[other]) - common):
                left.append(min(ids[i], ids[other]))
                right.append(max(ids[i], ids[other]))
                groups[groups == groups[other]] = groups[i]
    return pa.table({"a": pa.array(left, pa.int64()), "b": pa.array(right, pa.int64())})


def n_blocks(n: Column, n_words: Column) -> Column:
    return F.greatest(F.ceil(n / BLOCK), F.ceil(n_words / BLOCK_WORDS)).cast("int")


def block_pairs(placed: DataFrame) -> DataFrame:
    """Members of buckets with several groups, once for each block that they meet.

    ``placed`` has bucket, band, doc_id, own_words and label.  Blocks hold either
    members of the bucket's largest group or others, and two blocks of the
    largest group never meet.  Pair (i, j) of blocks holds i as side 0 and j as
    side 1.
    """
    groups = placed.groupBy("bucket", "label").agg(F.count(F.lit(1)).alias("n"), F.sum("own_words").alias("n_words"))
    split = (
        groups.groupBy("bucket")
        .agg(F.max(F.struct("n", "label", "n_words")).alias("main"), F.sum("n").alias("n"), F.sum("n_words").alias("n_words"))
        .where(F.col("n") > F.col("main.n"))
        .select(
            "bucket",
            F.col("main.label").alias("main"),
            n_blocks(F.col("main.n"), F.col("main.n_words")).alias("main_blocks"),
            n_blocks(F.col("n") - F.col("main.n"), F.col("n_words") - F.col("main.n_words")).alias("rest_blocks"),
        )
    )
    in_main, draw = F.col("label") == F.col("main"), F.xxhash64("doc_id")
    block = F.when(in_main, F.col("rest_blocks") + F.pmod(draw, "main_blocks")).otherwise(F.pmod(draw, "rest_blocks"))
    met = F.col("rest_blocks") + F.when(in_main, F.lit(0)).otherwise(F.col("main_blocks"))
    return (
        placed.join(split, "bucket")
        .select("bucket", "band", "doc_id", "label", block.cast("int").alias("block"), F.explode(F.sequence(F.lit(0), met - 1)).alias("other"))
        .select(
            "bucket",
            "band",
            F.least("block", "other").alias("i"),
            F.greatest("block", "other").alias("j"),
            (F.col("block") > F.col("other")).cast("int").alias("side"),
            "doc_id",
            "label",
        )
    )


def links_across_groups(buckets: DataFrame, labels: DataFrame, signed: DataFrame, texts: DataFrame) -> DataFrame:
    """Links (a, b) that join different groups, from all likely pairs in buckets of three or more."""
    placed = buckets.where("n > 2").join(labels, "doc_id", "left").withColumn("label", F.coalesce("label", "doc_id"))
    placed = staged(placed.select("bucket", "band", "own_words", "doc_id", "label"), "placed_members")
    spread = block_pairs(placed).join(signed, "doc_id").select("bucket", "band", "i", "j", "side", "doc_id", "label", "signature")
    pair = ["bucket", "band", "i", "j"]
    likely = staged(spread.groupBy(pair).applyInArrow(with_likely_partner, spread.schema), "likely_members")
    compared = likely.join(texts, "doc_id").withColumn("words", word_hashes(F.col("text"))).drop("text")
    return staged(compared.groupBy(pair).applyInArrow(joining_links, "a long, b long").distinct(), "joining_links")


def near_duplicate_groups(docs: DataFrame) -> DataFrame:
    """doc_id, text_id and group_id of every row of ``docs`` (doc_id, text).

    ``text_id`` is the smallest doc_id with exactly this text, ``group_id`` the
    smallest doc_id connected by equal texts or by links of similarity
    ``SIMILARITY`` or more.  A text of fewer than five words is one run.  Texts
    without words are only grouped with equal texts; a NULL text is alone.
    Rows that share a doc_id count as one document with several texts.
    """
    words = docs.where("text IS NOT NULL AND doc_id IS NOT NULL").select(
        "doc_id", F.xxhash64("text").alias("h1"), F.xxhash64("text", F.lit(1)).alias("h2"), word_hashes(F.col("text")).alias("words")
    ).withColumn("n_words", F.size("words"))
    signed = staged(words.mapInArrow(sign, "doc_id long, h1 long, h2 long, n_words int, signature array<int>"), "signatures")
    copies = staged(signed.groupBy("h1", "h2").agg(F.min("doc_id").alias("text_id")), "equal_texts")
    worded = signed.where(F.exists("signature", lambda register: register != 0))
    first = copies.withColumnRenamed("text_id", "doc_id")
    representatives = worded.join(first, ["h1", "h2", "doc_id"], "left_semi").select("doc_id", "n_words", "signature")
    bands = F.transform(
        F.sequence(F.lit(0), F.lit(BANDS - 1)),
        lambda band: F.xxhash64(band, F.slice("signature", band * BAND_REGISTERS + 1, F.lit(BAND_REGISTERS))),
    )
    banded = staged(representatives.select("doc_id", "n_words", F.posexplode(bands).alias("band", "bucket")), "bands")
    leaders = (
        banded.groupBy("bucket", "band")
        .agg(F.min("doc_id").alias("leader"), F.count(F.lit(1)).alias("n"))
        .where("n > 1")
    )
    buckets = staged(banded.withColumnRenamed("n_words", "own_words").join(leaders, ["bucket", "band"]), "buckets")
    to_leader = buckets.where("doc_id <> leader").select(F.col("leader").alias("a"), F.col("doc_id").alias("b")).distinct()
    to_leader = staged(to_leader, "leader_pairs")
    # Merged by sorting at every size: the ids grow with the corpus and must not be broadcast.
    shared = buckets.select("doc_id").distinct().hint("merge")
    texts = staged(docs.select("doc_id", "text").join(shared, "doc_id", "left_semi"), "bucket_texts")
    links = verified(to_leader, texts)
    labels = components(links)
    more = links_across_groups(buckets, labels, representatives.select("doc_id", "signature"), texts)
    if not more.isEmpty():
        labels = components(links.union(more))
    texts = copies.join(labels, copies.text_id == labels.doc_id, "left").select(
        "h1", "h2", "text_id", F.coalesce("label", "text_id").alias("group_id")
    )
    grouped = signed.select("doc_id", "h1", "h2").join(texts, ["h1", "h2"]).select("doc_id", "text_id", "group_id")
    alone = docs.where("text IS NULL OR doc_id IS NULL").select("doc_id", F.col("doc_id").alias("text_id"), F.col("doc_id").alias("group_id"))
    return grouped.unionByName(alone)


def one_of_each_group(docs: DataFrame) -> DataFrame:
    """``docs`` without the documents whose group has a smaller doc_id."""
    groups = staged(near_duplicate_groups(docs), "duplicate_groups")
    repeated = groups.where("doc_id <> group_id").select("doc_id").distinct()
    return docs.join(repeated, "doc_id", "left_anti").select(docs.columns)


def document_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate group of every document."""
    return near_duplicate_groups(read_table(spark, tables_dir, "documents").select("doc_id", "text"))
