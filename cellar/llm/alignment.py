"""Align the tokens that two tokenizers make of the same text.

Both tokenizations cut the same bytes, so aligning them is merging two sorted
lists of token ends.  The merge path is divided into pieces of equal work: a
binary search along a diagonal tells where each piece starts in both lists, and
all pieces then advance side by side, one token a step.  Every piece emits the
overlaps on its way; places where both lists end a token close a group, and
counting them along the whole path joins the groups that a boundary had divided.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache, partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cellar.functions.sizing import broadcast_if_small
from cellar.llm.staging import staged
from cellar.llm.tokens import (
    WordIds,
    encode_pieces,
    encode_words,
    gathered,
    piece_tokenizer,
    plain_tokenizer,
    row_slices,
    tokenizer_file,
)
from cellar.sources.tables import read_table

TOKENIZER_A = "byte_bpe_50k.json"
TOKENIZER_B = "piece_bpe_32k.model"

# Steps of the merge path in one piece, and words that are aligned at once.
PIECE_STEPS = 256
SLICE_WORDS = 200_000

# Counted id pairs that are sent to every executor; with more of them Spark shuffles both sides.
MAX_BROADCAST_PAIRS = 4_000_000

# Neither tokenizer joins what stands on both sides of a single space between other characters.
SINGLE_SPACE = r"(?U)(?<=\S) (?=\S)"

ALIGNED = (
    "doc_id bigint, n_a bigint, n_b bigint, n_groups bigint, n_links bigint, groups string,"
    " links array<struct<a: int, b: int, times: int>>"
)


def starts_of_pieces(a_ends: np.ndarray, b_ends: np.ndarray, diagonals: np.ndarray) -> np.ndarray:
    """How many tokens of A lie among the first ``diagonals`` ends of both lists; at equal ends A comes first."""
    low = np.maximum(0, diagonals - len(b_ends))
    high = np.minimum(diagonals, len(a_ends))
    while (open_ := np.flatnonzero(low < high)).size:
        middle = (low[open_] + high[open_]) // 2
        before = a_ends[middle] <= b_ends[diagonals[open_] - 1 - middle]
        low[open_[before]] = middle[before] + 1
        high[open_[~before]] = middle[~before]
    return low


def overlaps(a_ends: np.ndarray, b_ends: np.ndarray, steps: int = PIECE_STEPS) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Positions of the tokens of A and B that overlap, in text order, and the group of each pair.

    Both lists ascend and end at the same byte.  Each piece holds ``steps`` steps of the merge path.
    """
    total = len(a_ends) + len(b_ends)
    diagonals = np.arange(0, total, steps)
    i = starts_of_pieces(a_ends, b_ends, diagonals)
    j = diagonals - i
    beyond = np.iinfo(np.int64).max
    a_ends, b_ends = np.append(a_ends, beyond), np.append(b_ends, beyond)
    path = np.empty((3, len(diagonals), steps), np.int64)
    for step in range(steps):
        # Between the two halves of a common end the tokens at hand do not overlap; there a group closes.
        path[:, :, step] = i, j, (i > 0) & (a_ends[i - 1] == b_ends[j])
        a_first = a_ends[i] <= b_ends[j]
        i = np.minimum(i + a_first, len(a_ends) - 1)
        j = np.minimum(j + ~a_first, len(b_ends) - 1)
    i, j, closes = path.reshape(3, -1)[:, :total]
    linked = closes == 0
    return i[linked], j[linked], np.cumsum(closes)[linked]


@cache
def bytes_of_a(path: str) -> pa.BinaryArray:
    """Bytes of each entry: printable Latin-1 characters stand for themselves, those from U+0100 on for the other bytes in order."""
    plain = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = [byte for byte in range(256) if byte not in plain]
    byte_of = {chr(byte): byte for byte in plain} | {chr(256 + k): byte for k, byte in enumerate(others)}
    entries = plain_tokenizer(path).get_vocab(with_added_tokens=False)
    found = [b""] * (max(entries.values()) + 1)
    for entry, at in entries.items():
        found[at] = bytes(byte_of[c] for c in entry)
    return pa.array(found)


@cache
def bytes_of_b(path: str) -> pa.BinaryArray:
    pieces = piece_tokenizer(path)
    return pa.array(
        bytes([int(piece[3:5], 16)]) if pieces.is_byte(at) else piece.replace("▁", " ").encode()
        for at, piece in enumerate(map(pieces.id_to_piece, range(pieces.get_piece_size())))
    )


def sizes_of(entries: pa.BinaryArray) -> np.ndarray:
    return np.diff(np.frombuffer(entries.buffers()[1], np.int32)).astype(np.int64)


def given_back(words: WordIds, entries: pa.BinaryArray) -> pa.BinaryArray:
    """The bytes that the ids of each word stand for."""
    sizes = sizes_of(entries)
    joined = gathered(np.frombuffer(entries.buffers()[2], np.uint8), (np.cumsum(sizes) - sizes)[words.ids], sizes[words.ids])
    ends = np.concatenate([[0], np.cumsum(sizes[words.ids])])[np.append(words.starts, len(words.ids))].astype(np.int32)
    return pa.Array.from_buffers(pa.binary(), len(words.starts), [None, pa.py_buffer(ends), pa.py_buffer(joined)])


def align_tokens(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Groups of tokens of A and B that cut a text at the same bytes, and all links inside the groups.

    ``groups`` lists the ids of both sides in text order, as in ``5,7|9;8|3,4``;
    ``links`` has each overlapping id pair with its number of times.  A text
    that is NULL or empty, or that one tokenizer cannot give back unchanged, has
    no tokens: zeros, no links and an empty ``groups``.  An empty table gives no rows;
    columns other than doc_id and text are left out.  Memory grows with the longest text.
    """
    text = F.coalesce("text", F.lit(""))
    words = F.when(text != "", F.split(text, SINGLE_SPACE)).otherwise(F.array().cast("array<string>"))
    return docs.select(F.col("doc_id").cast("bigint"), words.alias("words")).mapInArrow(
        partial(_align_batches, tokenizer_dir=tokenizer_dir), ALIGNED
    )


def _align_batches(batches: Iterator[pa.RecordBatch], tokenizer_dir: str | None) -> Iterator[pa.RecordBatch]:
    a_path, b_path = (tokenizer_file(tokenizer_dir, name) for name in (TOKENIZER_A, TOKENIZER_B))
    a_tokenizer, b_tokenizer = plain_tokenizer(a_path), piece_tokenizer(b_path)
    a_bytes, b_bytes = bytes_of_a(a_path), bytes_of_b(b_path)
    sizes = sizes_of(a_bytes), sizes_of(b_bytes)
    for batch in batches:
        words = batch.column("words")
        coded = words.flatten().dictionary_encode()
        spaced = pc.binary_join_element_wise(" ", coded.dictionary, "")
        a_words = WordIds(spaced, partial(encode_words, a_tokenizer))
        b_words = WordIds(coded.dictionary, partial(encode_pieces, b_tokenizer))
        whole = pc.and_(*(pc.equal(given_back(*side), spaced.cast(pa.binary())) for side in ((a_words, a_bytes), (b_words, b_bytes))))
        whole = whole.to_numpy(zero_copy_only=False)
        which = coded.indices.to_numpy()
        bounds = words.offsets.to_numpy().astype(np.int64)
        bounds -= bounds[0]
        for start, stop in row_slices(np.diff(bounds), SLICE_WORDS):
            n_words = np.diff(bounds[start : stop + 1])
            here = which[bounds[start] : bounds[stop]]
            row = np.repeat(np.arange(stop - start), n_words)
            usable = np.bincount(row, ~whole[here], stop - start) == 0
            here, row = here[usable[row]], row[usable[row]]
            (a, a_lengths), (b, b_lengths) = a_words.of(here), b_words.of(here)
            counts = (np.bincount(row, lengths, stop - start).astype(np.int64) for lengths in (a_lengths, b_lengths))
            yield _aligned_rows(batch.column("doc_id")[start:stop], a, b, *counts, *sizes)


def _aligned_rows(
    doc_ids: pa.Array,
    a: np.ndarray,
    b: np.ndarray,
    a_count: np.ndarray,
    b_count: np.ndarray,
    a_sizes: np.ndarray,
    b_sizes: np.ndarray,
) -> pa.RecordBatch:
    """Rows of ALIGNED for texts whose ids lie one behind the other in ``a`` and ``b``."""
    i, j, group = overlaps(np.cumsum(a_sizes[a]), np.cumsum(b_sizes[b]))
    row_of_a = np.repeat(np.arange(len(a_count)), a_count)
    row = row_of_a[i]
    last = np.flatnonzero(np.diff(group, append=-1))
    pairs, times = np.unique((row * len(a_sizes) + a[i]) * len(b_sizes) + b[j], return_counts=True)
    rest, pair_b = np.divmod(pairs, len(b_sizes))
    pair_row, pair_a = np.divmod(rest, len(a_sizes))
    links = pa.StructArray.from_arrays(
        [pa.array(values.astype(np.int32)) for values in (pair_a, pair_b, times)], names=["a", "b", "times"]
    )
    counted = [np.bincount(rows, minlength=len(a_count)) for rows in (row[last], row, pair_row)]
    link_bounds = np.concatenate([[0], np.cumsum(counted[2])]).astype(np.int32)
    return pa.RecordBatch.from_arrays(
        [
            doc_ids,
            *map(pa.array, (a_count, b_count, counted[0], counted[1])),
            _written_groups(a, b, a_count, b_count, i[last], j[last]),
            pa.ListArray.from_arrays(pa.array(link_bounds), links),
        ],
        names=["doc_id", "n_a", "n_b", "n_groups", "n_links", "groups", "links"],
    )


def _written_groups(
    a: np.ndarray, b: np.ndarray, a_count: np.ndarray, b_count: np.ndarray, a_last: np.ndarray, b_last: np.ndarray
) -> pa.Array:
    """The groups of each text as decimal ids; ``a_last`` and ``b_last`` are the last tokens of every group."""
    # In the written order every group has its A tokens before its B tokens.
    a_place = np.arange(len(a)) + np.repeat(np.append(0, b_last[:-1] + 1)[: len(a_last)], np.diff(a_last, prepend=-1))
    b_place = np.arange(len(b)) + np.repeat(a_last + 1, np.diff(b_last, prepend=-1))
    width = len(str(max(a.max(initial=0), b.max(initial=0))))
    written = np.zeros((len(a) + len(b), width + 1), np.uint8)
    decimals = np.array([str(k) for k in range(10**width)], f"S{width}").view(np.uint8).reshape(-1, width)
    written[a_place, :width] = decimals[a]
    written[b_place, :width] = decimals[b]
    written[:, width] = ord(",")
    written[a_place[a_last], width] = ord("|")
    written[b_place[b_last], width] = ord(";")
    ends = np.cumsum(a_count + b_count)
    written[ends[ends > 0] - 1, width] = 0
    used = written != 0
    offsets = np.concatenate([[0], np.cumsum(used.sum(axis=1))])[np.append(0, ends)].astype(np.int32)
    return pa.Array.from_buffers(pa.string(), len(ends), [None, pa.py_buffer(offsets), pa.py_buffer(written[used])])


def count_links(aligned: DataFrame) -> DataFrame:
    """For every linked id pair how many rows hold it, and whether no other pair of its A id is in more rows."""
    counts = aligned.select(F.inline("links")).groupBy("a", "b").agg(F.count(F.lit(1)).alias("n_rows"))
    highest = F.max("n_rows").over(Window.partitionBy("a"))
    return counts.withColumn("is_best", F.col("n_rows") == highest)


def aligned_documents(spark: SparkSession, tables_dir: str, max_broadcast_pairs: int = MAX_BROADCAST_PAIRS) -> DataFrame:
    """Per document: its tokens, groups and links, and how common its links are in the whole table."""
    aligned = align_tokens(read_table(spark, tables_dir, "documents")).select(
        F.monotonically_increasing_id().alias("row"),
        "doc_id", "n_a", "n_b", "n_groups", "n_links",
        F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256)).alias("groups_sha256"),
        "links",
    )
    aligned = staged(aligned, "aligned_tokens")
    pairs = broadcast_if_small(staged(count_links(aligned), "linked_pairs"), max_broadcast_pairs)
    common = (
        aligned.select("row", F.inline("links"))
        .join(pairs, ["a", "b"])
        .groupBy("row")
        .agg(
            F.sum(F.when(F.col("is_best"), F.col("times")).otherwise(0)).alias("n_best"),
            F.sum(F.col("n_rows") * F.col("times")).alias("count_sum"),
        )
    )
    return aligned.join(common, "row", "left").select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links",
        F.coalesce("n_best", F.lit(0)).cast("bigint").alias("n_best"),
        F.coalesce("count_sum", F.lit(0)).cast("bigint").alias("count_sum"),
        "groups_sha256",
    )
