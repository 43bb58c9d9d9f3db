"""Pack documents into token sequences of a fixed capacity.

Best fit is planned over the histogram of lengths, not over documents: sequences
with the same room left form one range of numbers and are filled together, so
the plan costs the same for a thousand documents and for a trillion.  Every
document then takes the slot that the plan holds for its rank among documents
of its length.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections import defaultdict
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cellar.llm.staging import staged
from cellar.llm.tokens import WordIds, encode_words, row_slices, tokenizer_file, word_tokenizer
from cellar.sources.tables import read_table

TOKENIZER = "word_bpe_49k.json"
CAPACITY = 4096
END_OF_DOCUMENT = 1

# Groups that the documents of one length are ranked in, so that a common length is ranked by many tasks.
SHARES = 64

# The tokenizer drops white space and never joins a letter and the punctuation behind it.
BETWEEN_WORDS = r"[ \t\n\x0B\f\r]+|(?<=\p{L})(?=[.,;:!?])"
SLICE_WORDS = 500_000

PIECES = "doc_id bigint, piece int, start bigint, length bigint, ids binary"
SLOT = np.dtype([("length", "i8"), ("rank", "i8"), ("sequence", "i8"), ("each", "i8"), ("offset", "i8")])


def token_pieces(docs: DataFrame, capacity: int = CAPACITY, tokenizer_dir: str | None = None) -> DataFrame:
    """Each document's token ids, closed by END_OF_DOCUMENT and cut into pieces of at most ``capacity``.

    ``ids`` holds unsigned 32-bit numbers, little end first.  A NULL or empty
    text has only the closing id.  An empty table gives no rows; columns other
    than doc_id and text are left out.
    """
    words = F.split(F.coalesce("text", F.lit("")), BETWEEN_WORDS).alias("words")
    return docs.select(F.col("doc_id").cast("bigint"), words).mapInArrow(
        partial(_cut_documents, capacity=capacity, tokenizer_dir=tokenizer_dir), PIECES
    )


def _cut_documents(batches: Iterator[pa.RecordBatch], capacity: int, tokenizer_dir: str | None) -> Iterator[pa.RecordBatch]:
    tokenizer = word_tokenizer(tokenizer_file(tokenizer_dir, TOKENIZER))

    for batch in batches:
        words = batch.column("words")
        coded = words.flatten().dictionary_encode()
        known = WordIds(coded.dictionary, partial(encode_words, tokenizer))
        which = coded.indices.to_numpy()
        bounds = words.offsets.to_numpy().astype(np.int64)
        bounds -= bounds[0]
        for start, stop in row_slices(np.diff(bounds), SLICE_WORDS):
            ids, per_word = known.of(which[bounds[start] : bounds[stop]])
            ends = np.concatenate([[0], np.cumsum(per_word)])[bounds[start : stop + 1] - bounds[start]]
            yield _pieces_of(batch.column("doc_id")[start:stop], ids, ends, capacity)


def _pieces_of(doc_ids: pa.Array, ids: np.ndarray, ends: np.ndarray, capacity: int) -> pa.RecordBatch:
    """Rows of PIECES for documents whose ids lie between neighbouring ``ends``."""
    ids = np.insert(ids, ends[1:], END_OF_DOCUMENT).astype("<u4")
    sizes = np.diff(ends) + 1
    pieces = -(-sizes // capacity)
    piece = np.arange(pieces.sum()) - np.repeat(np.cumsum(pieces) - pieces, pieces)
    lengths = np.minimum(np.repeat(sizes, pieces) - piece * capacity, capacity)
    offsets = np.concatenate([[0], np.cumsum(lengths * 4)]).astype(np.int32)
    return pa.RecordBatch.from_arrays(
        [
            doc_ids.take(pa.array(np.repeat(np.arange(len(doc_ids)), pieces))),
            pa.array(piece.astype(np.int32)),
            pa.array(piece * capacity),
            pa.array(lengths),
            pa.Array.from_buffers(pa.binary(), len(lengths), [None, pa.py_buffer(offsets), pa.py_buffer(ids)]),
        ],
        names=["doc_id", "piece", "start", "length", "ids"],
    )


def plan_slots(histogram: dict[int, int], capacity: int = CAPACITY) -> np.ndarray:
    """Slots of SLOT type for ``histogram[length]`` pieces of every length, longest first.

    Each slot serves the ranks from ``rank`` on: ``each`` of them lie side by
    side from ``offset`` in every sequence from ``sequence`` on.  Pieces go
    where least room is left; new sequences are opened only when none fits.
    """
    slots = []
    rooms: list[int] = []  # room left in any open sequence, ascending
    open_ranges: dict[int, list[tuple[int, int]]] = defaultdict(list)  # room left: first sequence and number of them
    n_sequences = 0

    def leave(room: int, first: int, count: int) -> None:
        if room and count:
            if not open_ranges[room]:
                insort(rooms, room)
            open_ranges[room].append((first, count))

    for length in sorted(histogram, reverse=True):
        rank, left = 0, histogram[length]
        while left:
            at = bisect_left(rooms, length)
            if at < len(rooms):
                room = rooms[at]
                first, count = open_ranges[room].pop()
                if not open_ranges[room]:
                    rooms.pop(at)
            else:
                room, first, count = capacity, n_sequences, -(-left // (capacity // length))
                n_sequences += count
            each = min(room // length, left)
            filled = min(count, left // each)
            slots.append((length, rank, first, each, capacity - room))
            leave(room - each * length, first, filled)
            leave(room, first + filled, count - filled)
            rank += filled * each
            left -= filled * each
    return np.array(slots, SLOT)


def pack(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """``pieces`` with the ``sequence_id`` and ``offset`` at which each lies.

    ``length`` must be from 1 to ``capacity``.  Pieces of a length are ranked
    in SHARES groups; the sizes of all groups (at most ``capacity`` times
    SHARES numbers) are all that the plan needs.  Equal rows get places of their own.
    """
    rows = staged(pieces.withColumn("_row", F.monotonically_increasing_id()), "pieces")
    rows = rows.withColumn("_share", F.pmod(F.xxhash64("_row"), F.lit(SHARES)).cast("int"))
    sizes = rows.groupBy("length", "_share").agg(F.count(F.lit(1)).alias("n")).toArrow().to_pandas()
    sizes = sizes.sort_values(["length", "_share"], ignore_index=True)
    before = np.zeros((capacity + 1, SHARES), np.int64)
    before[sizes["length"], sizes["_share"]] = sizes.groupby("length")["n"].cumsum() - sizes["n"]
    slots = np.sort(plan_slots(sizes.groupby("length")["n"].sum().to_dict(), capacity), order=["length", "rank"])
    ranked = rows.withColumn("_rank", F.row_number().over(Window.partitionBy("length", "_share").orderBy("_row")))
    schema = ", ".join(f"`{name}` {kind}" for name, kind in [*pieces.dtypes, ("sequence_id", "bigint"), ("offset", "int")])
    return ranked.mapInArrow(partial(_take_slots, slots=slots, before=before), schema)


def _take_slots(batches: Iterator[pa.RecordBatch], slots: np.ndarray, before: np.ndarray) -> Iterator[pa.RecordBatch]:
    # The ranks of all lengths lie on one line, so that one search finds every slot.
    latest = slots["rank"].max(initial=0)
    line = slots["length"] * (latest + 1) + slots["rank"]
    for batch in batches:
        length = batch.column("length").to_numpy()
        rank = before[length, batch.column("_share").to_numpy()] + batch.column("_rank").to_numpy() - 1
        slot = slots[np.searchsorted(line, length * (latest + 1) + np.minimum(rank, latest), side="right") - 1]
        inside = rank - slot["rank"]
        kept = batch.drop_columns(["_row", "_share", "_rank"])
        yield pa.RecordBatch.from_arrays(
            [
                *kept.columns,
                pa.array(slot["sequence"] + inside // slot["each"]),
                pa.array((slot["offset"] + inside % slot["each"] * length).astype(np.int32)),
            ],
            names=[*kept.schema.names, "sequence_id", "offset"],
        )


def training_sequences(packed: DataFrame) -> DataFrame:
    """One row per sequence: its token ids and where each document's piece begins.

    ``packed`` needs the columns of ``token_pieces`` and ``pack``.
    """
    parts = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "piece", "ids")))
    return (
        packed.groupBy("sequence_id")
        .agg(parts.alias("parts"))
        .select(
            "sequence_id",
            F.aggregate("parts", F.lit(b""), lambda ids, part: F.concat(ids, part["ids"])).alias("ids"),
            F.transform("parts", lambda part: F.struct(part["offset"], part["doc_id"], part["piece"])).alias("documents"),
        )
    )


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where every document's tokens lie in sequences of 4096, with a checksum of the ids."""
    pieces = token_pieces(read_table(spark, tables_dir, "documents"))
    return pack(pieces.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32")))
