"""Packing: every id lies in exactly one place, and few sequences are used."""

import zlib
from collections import defaultdict

import numpy as np
import pytest

from cellar.llm import packing
from cellar.llm.tokens import tokenizer_file, word_tokenizer

SCHEMA = "doc_id long, text string, sequence_id string"


def ids_of(text):
    tokenizer = word_tokenizer(tokenizer_file(None, packing.TOKENIZER))
    return [*tokenizer.encode(text or "", add_special_tokens=False).ids, packing.END_OF_DOCUMENT]


# Made-up texts with control strings, composed characters and odd white space.
TEXTS = [None, "", " ", "é é x\x85y", "<|startoftext|> <|endoftext|>a", "ΑΣ ΑΣ\n\n'S don't 123", "one", "one", "long " * 9000]


def test_sequences_give_back_all_documents(spark, odd):
    given = [r.text for r in spark.read.parquet(f"{odd}/documents.parquet").collect()]
    texts = dict(enumerate(TEXTS + given))
    docs = spark.createDataFrame([(i, text, "clash") for i, text in texts.items()], SCHEMA)
    back = defaultdict(list)
    sequences = packing.training_sequences(packing.pack(packing.token_pieces(docs))).collect()
    for row in sequences:
        ids = np.frombuffer(row.ids, "<u4")
        ends = [*(part.offset for part in row.documents[1:]), len(ids)]
        assert len(ids) <= packing.CAPACITY and row.documents[0].offset == 0
        for part, end in zip(row.documents, ends, strict=True):
            back[part.doc_id].append((part.piece, ids[part.offset : end].tolist()))
    assert {doc: [x for _, ids in sorted(parts) for x in ids] for doc, parts in back.items()} == {i: ids_of(t) for i, t in texts.items()}
    assert all(len(ids) == packing.CAPACITY for parts in back.values() for _, ids in sorted(parts)[:-1])
    assert len(sequences) <= 1.01 * sum(len(ids_of(text)) for text in texts.values()) / packing.CAPACITY + 1


def test_report_matches_the_tokenizer(spark, sf0001):
    texts = {r.doc_id: ids_of(r.text) for r in spark.read.parquet(f"{sf0001}/documents.parquet").collect()}
    for row in packing.packed_documents(spark, sf0001).collect():
        ids = texts[row.doc_id][row.start : row.start + packing.CAPACITY]
        assert (row.start, row.length) == (row.piece * packing.CAPACITY, len(ids))
        assert row.ids_crc32 == zlib.crc32(np.array(ids, "<u4").tobytes())


def best_fit(histogram, capacity):
    """Best fit over single pieces, longest first."""
    rooms = []
    for length in sorted(histogram, reverse=True):
        for _ in range(histogram[length]):
            fitting = [room for room in rooms if room >= length]
            if fitting:
                rooms.remove(min(fitting))
            rooms.append((min(fitting) if fitting else capacity) - length)
    return len(rooms)


@pytest.mark.parametrize("seed", range(8))
def test_plan_over_counts_is_as_good_as_one_over_pieces(seed):
    random = np.random.default_rng(seed)
    histogram = {int(length): int(random.integers(1, 60)) for length in random.integers(1, 101, 30)}
    filled, served = defaultdict(list), defaultdict(int)
    slots = packing.plan_slots(histogram, 100)
    for slot in slots:
        ranks = [s["rank"] for s in slots if s["length"] == slot["length"] and s["rank"] > slot["rank"]]
        for rank in range(slot["rank"], min([*ranks, histogram[int(slot["length"])]])):
            inside = rank - slot["rank"]
            filled[slot["sequence"] + inside // slot["each"]].append((slot["offset"] + inside % slot["each"] * slot["length"], slot["length"]))
            served[int(slot["length"])] += 1
    assert served == histogram
    for parts in filled.values():
        parts.sort()
        assert [at for at, _ in parts] == [sum(n for _, n in parts[:k]) for k in range(len(parts))]
        assert sum(n for _, n in parts) <= 100
    assert len(filled) == best_fit(histogram, 100)


def test_empty_table(spark):
    assert packing.pack(packing.token_pieces(spark.createDataFrame([], SCHEMA))).count() == 0
