"""Find documents that hold benchmark items, also when reworded.

Documents are read in passages of words.  The benchmark is dealt into groups of
items, few enough for the dimensions of one latent space.  A randomised singular
value decomposition of the passages' TF-IDF vectors, summed over the whole
corpus, gives the latent space of each group's vocabulary.  Passages near an
item by cosine in that space are candidates; each is checked by the longest
common subsequence of words with the item, and a looser match must also hold the
item's answer (its last sentence).
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellar.functions.sizing import collect_bounded
from cellar.llm.words import slices, word_hashes
from cellar.sources.tables import read_table

MAX_ITEMS = 100_000

# Items that share a latent space at most; with more, its dimensions hold too little of each item.
GROUP_ITEMS = 256
# Items looked for in one reading of the corpus; bounds the memory of a task.
PORTION_ITEMS = 4096

# Words between the starts of neighbouring passages, and such steps in a passage.
STEP_WORDS = 16
PASSAGE_STEPS = 4
PASSAGE_WORDS = STEP_WORDS * PASSAGE_STEPS

# Words found in more than this share of all passages say little about an item and are left out,
# but the rarest words of every item stay, however often the item itself is copied.
COMMON_SHARE = 0.01
RAREST_WORDS = 8

RANK = 64
EXTRA_RANK = 16

# Least cosine of a candidate, and least shares of an item's words in order: alone, and together with the answer.
COSINE = 0.25
VERBATIM = 0.8
REWORDED = 0.5
ANSWER = 0.5


@dataclass
class Item:
    item_id: int
    words: list[int]
    answer: list[int]


@dataclass
class Group:
    """Items with a latent space of their own."""

    items: list[Item]
    # Place among the group's terms of every word of the vocabulary, -1 for words that tell nothing about its items.
    place: np.ndarray
    # Inverse passage frequency of the group's terms.
    weight: np.ndarray

    def known(self, at: np.ndarray, term: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Of words at some positions, those that are terms of the group."""
        own = self.place[term]
        telling = own >= 0
        return at[telling], own[telling]

    def item_terms(self, vocabulary: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        unit = np.repeat(np.arange(len(self.items)), [len(item.words) for item in self.items])
        return self.known(unit, np.searchsorted(vocabulary, all_words(self.items)))


def all_words(items: list[Item]) -> np.ndarray:
    return np.array([word for item in items for word in item.words], np.int64).view(np.uint64)


def portions(items: list[Item]) -> Iterator[list[Item]]:
    """Items in portions of about PORTION_ITEMS; what has one id stays together."""
    items = sorted(items, key=lambda item: item.item_id)
    start = 0
    for at in range(1, len(items) + 1):
        if at == len(items) or (at - start >= PORTION_ITEMS and items[at].item_id != items[at - 1].item_id):
            yield items[start:at]
            start = at


def benchmark_passages(benchmark: DataFrame) -> list[Item]:
    """Items as word hashes; a long item is cut into passages that are looked for one by one."""
    last_sentence = F.regexp_extract(F.trim("text"), r"([^.!?\n]+[.!?]*)\s*$", 1)
    rows = benchmark.where("item_id IS NOT NULL").select(
        "item_id", word_hashes(F.col("text")).alias("words"), word_hashes(last_sentence).alias("answer")
    )
    items = []
    for row in collect_bounded(rows, MAX_ITEMS, "benchmark items"):
        n = -(-len(row.words) // PASSAGE_WORDS)
        for k in range(n):
            words = row.words[len(row.words) * k // n : len(row.words) * (k + 1) // n]
            items.append(Item(row.item_id, words, row.answer if k == n - 1 else []))
    return items


def known_words(vocabulary: np.ndarray, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Positions of the words that are in the sorted vocabulary, and their terms."""
    term = np.searchsorted(vocabulary, words)
    term[term == len(vocabulary)] = 0
    at = np.flatnonzero(vocabulary[term] == words)
    return at, term[at]


def steps_of(bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First step of each row, and the row of each step; rows are cut into steps of STEP_WORDS words."""
    counts = -(-np.diff(bounds) // STEP_WORDS)
    return np.r_[0, np.cumsum(counts)], np.repeat(np.arange(len(counts)), counts)


def tf_idf(unit: np.ndarray, term: np.ndarray, weight: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Entries (passage, term, value) of unit-length rows; ``unit`` is the passage of each word."""
    keys, counts = np.unique(unit * len(weight) + term, return_counts=True)
    passage, term = keys // len(weight), keys % len(weight)
    value = counts * weight[term]
    length = np.sqrt(np.bincount(passage, value**2))
    return passage, term, value / np.maximum(length[passage], 1e-12)


def gram_times(passage: np.ndarray, term: np.ndarray, value: np.ndarray, probes: np.ndarray) -> np.ndarray:
    """A'A times the probes for the TF-IDF matrix A with these entries."""
    if not len(passage):
        return np.zeros_like(probes)
    starts = np.flatnonzero(np.r_[True, passage[1:] != passage[:-1]])
    row = np.cumsum(np.r_[False, passage[1:] != passage[:-1]])
    projected = np.add.reduceat(value[:, None] * probes[term], starts, axis=0)
    order = np.argsort(term, kind="stable")
    firsts = np.flatnonzero(np.r_[True, np.diff(term[order]) > 0])
    result = np.zeros_like(probes)
    result[term[order][firsts]] = np.add.reduceat(value[order, None] * projected[row[order]], firsts, axis=0)
    return result


def common_length(masks: dict[int, int], n: int, words: Iterable[int]) -> int:
    """Length of the longest common subsequence; ``masks`` has the places of each of the n words as bits."""
    every = (1 << n) - 1
    row = every
    for word in words:
        places = masks.get(word)
        if places:
            both = row & places
            row = ((row + both) | (row - both)) & every
    return n - row.bit_count()


def places(words: list[int]) -> dict[int, int]:
    masks: dict[int, int] = {}
    for at, word in enumerate(words):
        masks[word] = masks.get(word, 0) | 1 << at
    return masks


def passage_counts(texts: DataFrame, vocabulary: np.ndarray) -> np.ndarray:
    """In how many passages of the corpus each word is found, and last the number of passages."""
    height = max(1, min(4096, 2**26 // len(vocabulary)))

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = np.zeros(len(vocabulary) + 1, np.int64)
        for batch in batches:
            for _, words, _ in slices(batch, "words"):
                for start in range(0, len(words), height * PASSAGE_WORDS):
                    at, term = known_words(vocabulary, words[start : start + height * PASSAGE_WORDS])
                    held = np.zeros((height, len(vocabulary)), bool)
                    held[at // PASSAGE_WORDS, term] = True
                    found[:-1] += np.count_nonzero(held, axis=0)
                found[-1] += -(-len(words) // PASSAGE_WORDS)
        yield pa.record_batch([pa.array(np.arange(len(found))), pa.array(found)], ["term", "n"])

    counted = texts.mapInArrow(count, "term long, n long").groupBy("term").agg(F.sum("n").alias("n")).toArrow()
    n = np.zeros(len(vocabulary) + 1)
    n[counted["term"].to_numpy()] = counted["n"].to_numpy()
    return n


def item_groups(items: list[Item], vocabulary: np.ndarray, n: np.ndarray) -> list[Group]:
    """Deal items into groups of equal size and choose the terms of each; ``n`` is from ``passage_counts``."""
    weight = np.maximum(np.log((1 + n[-1]) / (1 + n[:-1])), 1e-3)
    count = -(-len(items) // GROUP_ITEMS)
    groups = []
    for k in range(count):
        some = items[len(items) * k // count : len(items) * (k + 1) // count]
        telling = np.zeros(len(vocabulary), bool)
        own = np.searchsorted(vocabulary, all_words(some))
        telling[own] = n[own] <= COMMON_SHARE * n[-1]
        for item in some:
            own = np.searchsorted(vocabulary, np.unique(all_words([item])))
            telling[own[np.argsort(n[own], kind="stable")[:RAREST_WORDS]]] = True
        groups.append(Group(some, np.where(telling, np.cumsum(telling) - 1, -1), weight[telling]))
    return groups


def latent_spaces(texts: DataFrame, vocabulary: np.ndarray, groups: list[Group], n_passages: int) -> list[np.ndarray]:
    """Per group the right singular vectors (terms x RANK) of all TF-IDF passages, the corpus's and the group's.

    Every task multiplies its own passages with the same random probes; the sum
    of the products is all that is needed for the decomposition.  Benchmark
    passages are weighted to count as much as the corpus together.
    """
    width = RANK + EXTRA_RANK
    # The terms of all groups lie one after the other.
    ends = np.cumsum([0, *(len(group.weight) for group in groups)])
    probes = np.random.default_rng(0).normal(size=(ends[-1], width)).astype(np.float32)
    sent = texts.sparkSession.sparkContext.broadcast((vocabulary, groups, probes))

    def project(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary, groups, probes = sent.value
        total = np.zeros_like(probes)
        for batch in batches:
            for _, words, _ in slices(batch, "words"):
                known = known_words(vocabulary, words)
                for group, start, end in zip(groups, ends[:-1], ends[1:], strict=True):
                    at, term = group.known(*known)
                    total[start:end] += gram_times(*tf_idf(at // PASSAGE_WORDS, term, group.weight), probes[start:end])
        term = np.flatnonzero(total.any(axis=1))
        for k in range(width // 16):
            values = total[term, k * 16 : k * 16 + 16]
            yield pa.record_batch(
                [pa.array(term), pa.array(np.full(len(term), k, np.int32)), *map(pa.array, values.T.copy())],
                ["term", "part", *(f"v{i}" for i in range(16))],
            )

    names = [f"v{i}" for i in range(16)]
    products = texts.mapInArrow(project, "term long, part int, " + ", ".join(f"{name} float" for name in names))
    summed = products.groupBy("term", "part").agg(*(F.sum(name).alias(name) for name in names)).toArrow()
    images = np.zeros((ends[-1], width))
    term, part = summed["term"].to_numpy(), summed["part"].to_numpy()
    for i, name in enumerate(names):
        images[term, part * 16 + i] = summed[name].to_numpy()
    spaces = []
    for group, start, end in zip(groups, ends[:-1], ends[1:], strict=True):
        own_probes = probes[start:end, : end - start].astype(np.float64)
        image = images[start:end, : end - start]
        image += max(n_passages, 1) / len(group.items) * gram_times(*tf_idf(*group.item_terms(vocabulary), group.weight), own_probes)
        # Nystrom form of the randomised decomposition: one pass over the corpus gives the singular vectors.
        core = own_probes.T @ image
        values, vectors = np.linalg.eigh((core + core.T) / 2)
        sound = values > values.max(initial=0) * 1e-7
        left, _, _ = np.linalg.svd(image @ (vectors[:, sound] / np.sqrt(values[sound])), full_matrices=False)
        spaces.append(left[:, :RANK].astype(np.float32))
    return spaces


def unit_rows(values: np.ndarray) -> np.ndarray:
    return values / np.maximum(np.linalg.norm(values, axis=1, keepdims=True), 1e-12)


def find_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """doc_id, item_id, cosine, shared and answer_shared of each benchmark item found in a document.

    ``shared`` is the share of the item's words found in order, ``answer_shared``
    that of its last sentence.  NULL and empty texts hold nothing and are in
    nothing; repeated rows are reported each; without items nothing is found.
    """
    spark = docs.sparkSession
    schema = "doc_id long, item_id long, cosine double, shared double, answer_shared double"
    items = [item for item in benchmark_passages(benchmark) if item.words]
    if not items:
        return spark.createDataFrame([], schema)
    texts = docs.select("doc_id", word_hashes(F.col("text")).alias("words"))
    return reduce(DataFrame.union, (find_items(texts, portion, schema) for portion in portions(items)))


def find_items(texts: DataFrame, items: list[Item], schema: str) -> DataFrame:
    """Rows of ``find_leaks`` for some items; ``texts`` has doc_id and words."""
    vocabulary = np.unique(all_words(items))
    n = passage_counts(texts.select("words"), vocabulary)
    groups = item_groups(items, vocabulary, n)
    spaces = []
    for group, space in zip(groups, latent_spaces(texts.select("words"), vocabulary, groups, int(n[-1])), strict=True):
        # The last column adds up to a passage's squared length in the full space, so that a passage
        # which the latent space hardly represents is near nothing.
        terms = np.c_[space * group.weight[:, None], group.weight**2].astype(np.float32)
        latent = np.zeros((len(group.items), space.shape[1]), np.float32)
        unit, own = group.item_terms(vocabulary)
        np.add.at(latent, unit, terms[own, :-1])
        spaces.append((group, terms, unit_rows(latent)))
    sent = texts.sparkSession.sparkContext.broadcast((vocabulary, spaces))

    def search(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary, spaces = sent.value
        masks = [[(places(item.words), places(item.answer)) for item in group.items] for group, _, _ in spaces]
        for batch in batches:
            found = []
            for part, words, bounds in slices(batch, "words"):
                known = known_words(vocabulary, words)
                first_step, row_of_step = steps_of(bounds)
                for (group, terms, latent), group_masks in zip(spaces, masks, strict=True):
                    at, term = group.known(*known)
                    if not len(at):
                        continue
                    row = np.searchsorted(bounds, at, side="right") - 1
                    step = first_step[row] + (at - bounds[row]) // STEP_WORDS
                    starts = np.flatnonzero(np.r_[True, np.diff(step) > 0])
                    sums = np.zeros((len(row_of_step) + PASSAGE_STEPS, terms.shape[1]), np.float32)
                    sums[step[starts]] = np.add.reduceat(terms[term], starts, axis=0)
                    passages = sums[:-PASSAGE_STEPS].copy()
                    for k in range(1, PASSAGE_STEPS):
                        same = np.flatnonzero(row_of_step[k:] == row_of_step[:-k]) if k < len(row_of_step) else []
                        passages[same] += sums[k:][same]
                    filled = np.flatnonzero(passages.any(axis=1))
                    for some in np.array_split(filled, len(filled) // 20_000 + 1):
                        cosine = passages[some, :-1] / np.sqrt(passages[some, -1:]) @ latent.T
                        for i, j in zip(*np.nonzero(cosine >= COSINE), strict=True):
                            owner = row_of_step[some[i]]
                            start = bounds[owner] + (some[i] - first_step[owner]) * STEP_WORDS
                            region = words[max(bounds[owner], start - STEP_WORDS) : min(bounds[owner + 1], start + PASSAGE_WORDS + STEP_WORDS)]
                            shares = shares_in_order(group.items[j], group_masks[j], region.view(np.int64).tolist())
                            if shares:
                                found.append((part["doc_id"][int(owner)].as_py(), group.items[j].item_id, float(cosine[i, j]), *shares))
            yield pa.RecordBatch.from_pylist(
                [dict(zip(("doc_id", "item_id", "cosine", "shared", "answer_shared"), row, strict=True)) for row in best_per_item(found)],
                pa.schema([("doc_id", pa.int64()), ("item_id", pa.int64()), *((name, pa.float64()) for name in ("cosine", "shared", "answer_shared"))]),
            )

    return texts.mapInArrow(search, schema)


def shares_in_order(item: Item, masks: tuple[dict[int, int], dict[int, int]], region: list[int]) -> tuple[float, float] | None:
    """Shares of the item's words and of its answer's that a region holds in order; None if it does not hold the item."""
    shared = common_length(masks[0], len(item.words), region) / len(item.words)
    if shared < REWORDED:
        return None
    answered = common_length(masks[1], len(item.answer), region) / len(item.answer) if item.answer else 0.0
    return (shared, answered) if shared >= VERBATIM or answered >= ANSWER else None


def best_per_item(found: list[tuple]) -> list[tuple]:
    """Of overlapping passages that hold the same item, the one that shares most with it."""
    best: dict[tuple, tuple] = {}
    for row in found:
        if row[:2] not in best or row[3:] > best[row[:2]][3:]:
            best[row[:2]] = row
    return list(best.values())


def without_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``docs`` without the documents that hold a benchmark item."""
    leaks = find_leaks(docs, benchmark).select("doc_id").distinct()
    return docs.join(leaks, "doc_id", "left_anti").select(docs.columns)


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Benchmark items found in the documents."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    return find_leaks(docs, read_table(spark, tables_dir, "benchmark"))
