"""Phrases whose words occur together far more often than apart.

Prefix-free parsing cuts the corpus where the words themselves say so: a chunk
begins at each pair of words whose hash has a certain remainder, and the chunk
before it ends behind that pair.  Equal passages thus give equal chunks wherever
they stand, and the corpus becomes a dictionary of distinct chunks with their
frequencies.  Word runs are counted once per distinct chunk, weighted by its
frequency; a run inside the two words that neighbouring chunks share belongs to
the later chunk.

Most word runs are rare.  A first count over hashed runs of one and two words
leaves a bitmap of fixed size, and only runs whose parts may be frequent are then
counted as text, so that the bitmap saves work but never decides a result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cellar.llm.staging import staged
from cellar.llm.tokens import row_slices
from cellar.llm.words import STEP, mixed
from cellar.sources.tables import read_table

MIN_COUNT = 10
MAX_WORDS = 3
ABSORBED_PERCENT = 50
REPORTED = 2000
NO_LANGUAGE = "und"

# Two words are shared by neighbouring chunks, so that each run of MAX_WORDS lies in exactly one of them.
OVERLAP = MAX_WORDS - 1
# One pair of words in so many begins a chunk.
CHUNK_WORDS = 16
# The hashed counts: 2 ** BUCKET_BITS bits are sent to every executor.
BUCKET_BITS = 26

SLICE_BYTES = 4_000_000

WORD, GAP, BREAK = 0, 1, 2
KINDS = np.zeros(256, np.uint8)
KINDS[list(b" \t")] = GAP
KINDS[list(b".,;:!?\n\x0b\x0c\r")] = BREAK
LOWER = np.arange(256, dtype=np.uint8)
LOWER[ord("A") : ord("Z") + 1] += 32


class Words:
    """The words of some texts, each of which must end with a character between words.

    ``text`` has the words in lower case with one character behind each: a line
    feed where a piece ends, else a space.  Words are given by their place in it.
    """

    def __init__(self, texts: pa.StringArray):
        offsets = np.frombuffer(texts.buffers()[1], np.int32)[texts.offset : texts.offset + len(texts) + 1]
        data = np.frombuffer(texts.buffers()[2], np.uint8)[offsets[0] : offsets[-1]]
        kinds = KINDS[data]
        is_word = kinds == WORD
        edges = np.diff(is_word, prepend=False)
        starts, ends = np.flatnonzero(edges & is_word), np.flatnonzero(edges & ~is_word)
        self.row = np.searchsorted(offsets - offsets[0], starts, side="right") - 1
        self.piece = np.cumsum(kinds == BREAK)[starts]
        self.ends_piece = np.diff(self.piece, append=-1) != 0
        self.lengths = ends - starts
        self.starts = np.cumsum(self.lengths + 1) - self.lengths - 1
        text = LOWER[data]
        text[ends] = np.where(self.ends_piece, ord("\n"), ord(" "))
        self.text = text[is_word | edges].tobytes()

    def hashes(self) -> np.ndarray:
        """A number for each word, made of its length and its first and last eight bytes."""
        padded = bytes(8) + self.text + bytes(8)
        eight = np.ndarray(len(padded) - 7, "<u8", padded, strides=(1,))
        shorter = (8 * np.maximum(8 - self.lengths, 0)).astype(np.uint64)
        spare = np.minimum(shorter, np.uint64(63))
        head = eight[self.starts + 8] << spare
        tail = eight[self.starts + self.lengths] >> spare
        return mixed(head * STEP + tail + self.lengths.astype(np.uint64), 1)

    def texts(self, first: np.ndarray, last: np.ndarray, closed: np.ndarray | int = 0) -> pa.Array:
        """The text from word ``first`` to word ``last``, with the character behind it where ``closed``."""
        begins = self.starts[first].tolist()
        stops = (self.starts[last] + self.lengths[last] + closed).tolist()
        return pa.array([self.text[a:b] for a, b in zip(begins, stops, strict=True)], pa.binary()).cast(pa.string())


def summed(columns: dict[str, pa.Array], count: np.ndarray) -> Iterator[pa.RecordBatch]:
    """One row for each distinct combination of ``columns`` with the sum of ``count`` as ``n``."""
    table = pa.table({**columns, "n": pa.array(count)}).group_by(list(columns)).aggregate([("n", "sum")])
    yield from table.rename_columns([*columns, "n"]).to_batches()


def parse(docs: DataFrame) -> DataFrame:
    """The dictionary of distinct chunks: lang, chunk and how often it occurs (``n``).

    Words are separated by single spaces.  A chunk that ends its piece of text
    ends with a line feed; any other shares its last OVERLAP words with the next one.
    """
    ended = F.concat(F.coalesce("text", F.lit("")), F.lit("\n"))
    texts = docs.select(F.coalesce("lang", F.lit(NO_LANGUAGE)).alias("lang"), ended.alias("text"))
    chunks = texts.mapInArrow(_cut_chunks, "lang string, chunk string, n bigint")
    return chunks.groupBy("lang", "chunk").agg(F.sum("n").alias("n"))


def _cut_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = batch.column("text")
        for start, stop in row_slices(pc.binary_length(texts).to_numpy(), SLICE_BYTES):
            words = Words(texts[start:stop])
            if not len(words.row):
                continue
            hashes = words.hashes()
            pairs = mixed(hashes[:-1] * STEP + hashes[1:], 2)
            begins = np.diff(words.piece, prepend=-1) != 0
            begins[:-1] |= (pairs % np.uint64(CHUNK_WORDS) == 0) & ~words.ends_piece[:-1]
            first = np.flatnonzero(begins)
            following = np.append(first[1:], len(hashes))
            closed = words.ends_piece[following - 1]
            chunks = words.texts(first, following - 1 + np.where(closed, 0, OVERLAP), closed)
            langs = batch.column("lang")[start:stop].take(pa.array(words.row[first]))
            yield from summed({"lang": langs, "chunk": chunks}, np.ones(len(first), np.int64))


class Runs:
    """The word runs that each chunk of a batch owns, by number of words."""

    def __init__(self, batch: pa.RecordBatch):
        # A closed chunk ends with a line feed, and every chunk has a tab behind it.
        self.words = words = Words(batch.column("chunk"))
        self.count = batch.column("n").to_numpy()[words.row]
        ends = np.append(np.flatnonzero(np.diff(words.row)), len(words.row) - 1)
        closed = np.array([text.endswith("\n\t") for text in batch.column("chunk").to_pylist()], bool)
        self.left = ends[np.searchsorted(ends, np.arange(len(words.row)))] - np.arange(len(words.row)) + 1
        self.owned = closed[words.row] | (self.left > OVERLAP)
        hashes = words.hashes() + batch.column("salt").to_numpy().view(np.uint64)[words.row]
        following = np.append(hashes[1:], np.uint64(0))
        shift = np.uint64(64 - BUCKET_BITS)
        self.buckets = [mixed(hashes, 3) >> shift, mixed(hashes * STEP + following, 4) >> shift]

    def starting(self, size: int) -> np.ndarray:
        """First words of the runs of ``size`` words."""
        return np.flatnonzero(self.owned & (self.left >= size))


def _count_buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in filter(len, batches):
        runs = Runs(batch)
        at = [runs.starting(1), runs.starting(2)]
        buckets = np.concatenate([runs.buckets[k][at[k]] for k in (0, 1)]).astype(np.int64)
        yield from summed({"bucket": pa.array(buckets)}, np.concatenate([runs.count[at[0]], runs.count[at[1]]]))


def likely_frequent(chunks: DataFrame, min_count: int) -> np.ndarray:
    """A bitmap over hashed runs of one and two words; the bit of every run that occurs ``min_count`` times is set."""
    counted = chunks.mapInArrow(_count_buckets, "bucket bigint, n bigint").groupBy("bucket").agg(F.sum("n").alias("n"))
    bits = (
        counted.where(F.col("n") >= min_count)
        .groupBy(F.shiftright("bucket", 6).alias("place"))
        .agg(F.bit_or(F.expr("shiftleft(1L, cast(bucket & 63 AS int))")).alias("bits"))
        .toArrow()
    )
    bitmap = np.zeros(2 ** (BUCKET_BITS - 6), np.int64)
    bitmap[bits["place"].to_numpy()] = bits["bits"].to_numpy()
    return bitmap.view(np.uint8)


def word_runs(chunks: DataFrame, min_count: int = MIN_COUNT) -> DataFrame:
    """Runs of one to MAX_WORDS words that occur at least ``min_count`` times: lang, phrase, n_words and count ``n``."""
    ended = chunks.select("lang", F.concat("chunk", F.lit("\t")).alias("chunk"), "n", F.xxhash64("lang").alias("salt"))
    bitmap = chunks.sparkSession.sparkContext.broadcast(likely_frequent(ended, min_count))

    def count_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            runs = Runs(batch)
            one, two = (bitmap.value[b >> np.uint64(3)] >> (b & np.uint64(7)).astype(np.uint8) & 1 == 1 for b in runs.buckets)
            for size, likely in ((1, one), (2, two), (3, two & np.append(two[1:], False))):
                at = runs.starting(size)
                at = at[likely[at]]
                langs = batch.column("lang").take(pa.array(runs.words.row[at]))
                phrases = {"lang": langs, "phrase": runs.words.texts(at, at + size - 1)}
                for found in summed(phrases, runs.count[at]):
                    yield found.append_column("n_words", pa.array(np.full(found.num_rows, size, np.int32)))

    counted = ended.mapInArrow(count_runs, "lang string, phrase string, n bigint, n_words int")
    return (
        counted.groupBy("lang", "phrase", "n_words").agg(F.sum("n").alias("n")).where(F.col("n") >= min_count)
    )


def words_between(phrase: Column, first: Column | int, count: Column | int) -> Column:
    return F.array_join(F.slice(F.split(phrase, " "), first, count), " ")


def score_of(a: Column, left: Column, right: Column) -> Column:
    """floor(1,000,000 * a * a / (left * right)) for counts of up to 15 digits; no product loses a digit."""
    a, left, right = (count.cast("decimal(15,0)") for count in (a, left, right))
    return F.call_function("div", a * a * F.lit(1_000_000).cast("decimal(7,0)"), left * right)


def collocations(
    docs: DataFrame, min_count: int = MIN_COUNT, absorbed_percent: int = ABSORBED_PERCENT
) -> DataFrame:
    """Phrases of two or three words with the counts behind their score.

    A phrase found ``a`` times is cut where its parts, found ``l`` and ``r``
    times, explain it best; its score is a * a / (l * r) in millionths.  A
    phrase is left out if a longer one that contains it has at least
    ``absorbed_percent`` of its occurrences.  ``n`` is the number of words of the language.

    Rows without a language form the language ``und``; NULL and empty texts have
    no words; repeated rows count again; an empty table gives no rows.  Only lang and text are read.
    """
    chunks = staged(parse(docs), "chunks")
    runs = staged(word_runs(chunks, min_count), "word_runs")
    n_words = F.length("chunk") - F.length(F.translate("chunk", " ", "")) + 1
    owned = n_words - F.when(F.endswith("chunk", F.lit("\n")), 0).otherwise(OVERLAP)
    totals = chunks.groupBy("lang").agg(F.sum(F.col("n") * owned).alias("n"))

    longer = runs.where(F.col("n_words") == MAX_WORDS)
    inside = F.array(*(words_between(F.col("phrase"), k, MAX_WORDS - 1) for k in range(1, MAX_WORDS)))
    absorbing = longer.select("lang", F.explode(inside).alias("phrase"), "n").groupBy("lang", "phrase").agg(F.max("n").alias("longest"))
    candidates = (
        runs.where(F.col("n_words") > 1)
        .join(absorbing, ["lang", "phrase"], "left")
        .where(F.coalesce(100 * F.col("longest") < absorbed_percent * F.col("n"), F.lit(True)))
    )

    cuts = candidates.select("lang", "phrase", F.col("n").alias("a"), "n_words", F.explode(F.sequence(F.lit(1), F.col("n_words") - 1)).alias("k"))
    cuts = cuts.withColumn("left", words_between(F.col("phrase"), 1, F.col("k"))).withColumn(
        "right", words_between(F.col("phrase"), F.col("k") + 1, F.col("n_words"))
    )
    for part, count in (("left", "l"), ("right", "r")):
        cuts = cuts.join(runs.select("lang", F.col("phrase").alias(part), F.col("n").alias(count)), ["lang", part])
    score = score_of(F.col("a"), F.col("l"), F.col("r"))
    best = cuts.withColumn("score", score).groupBy("lang", "phrase", "a").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut"))
    return best.join(F.broadcast(totals), "lang").select("lang", "phrase", "a", "cut.l", "cut.r", "n", "cut.score")


def top_collocations(spark: SparkSession, tables_dir: str, n_reported: int = REPORTED) -> DataFrame:
    """The highest-scoring phrases of every language in ``documents``."""
    found = collocations(read_table(spark, tables_dir, "documents"))
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    return (
        found.withColumn("rank", F.row_number().over(order).cast("bigint"))
        .where(F.col("rank") <= n_reported)
        .select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
    )
