"""Token alignment against one pair of loops over all tokens of a text."""

import hashlib
from collections import Counter, defaultdict

import numpy as np
import pytest

from cellar.llm import alignment
from cellar.llm.tokens import piece_tokenizer, plain_tokenizer, tokenizer_file

SCHEMA = "doc_id long, text string, n_a string"

# Made-up texts: control strings, bytes outside the vocabularies, odd white space, marks that a tokenizer uses itself.
ODD = [
    "a▁b", " ", "  x ", " y  z  q", "naïve <|endoftext|> </s> <0x0A>", "a\r\nb\n\n c", "a   b",
    "\U0001f600 \U0001f600\U0001f468‍\U0001f469 é", "x", "word " * 300, None, "", "The same text.", "The same text.",
]


def expected(texts):
    a_path, b_path = tokenizer_file(None, alignment.TOKENIZER_A), tokenizer_file(None, alignment.TOKENIZER_B)
    a_bytes, b_bytes = alignment.bytes_of_a(a_path).to_pylist(), alignment.bytes_of_b(b_path).to_pylist()
    rows, links = {}, defaultdict(list)
    for doc, text in enumerate(texts):
        rows[doc] = (0, 0, 0, 0), ""
        if not text:
            continue
        a = plain_tokenizer(a_path).encode(" " + text, add_special_tokens=False).ids
        b = piece_tokenizer(b_path).encode(text)
        if not b"".join(a_bytes[x] for x in a) == (" " + text).encode() == b"".join(b_bytes[x] for x in b):
            continue
        a_ends, b_ends = np.cumsum([len(a_bytes[x]) for x in a]), np.cumsum([len(b_bytes[x]) for x in b])
        groups, start = [], 0
        for end in sorted({*a_ends} & {*b_ends}):
            sides = [[str(x) for x, e in zip(ids, ends, strict=True) if start < e <= end] for ids, ends in ((a, a_ends), (b, b_ends))]
            groups.append("|".join(map(",".join, sides)))
            start = end
        for x, x_end in zip(a, a_ends, strict=True):
            for y, y_end in zip(b, b_ends, strict=True):
                if x_end - len(a_bytes[x]) < y_end and y_end - len(b_bytes[y]) < x_end:
                    links[doc].append((x, y))
        rows[doc] = (len(a), len(b), len(groups), len(links[doc])), hashlib.sha256(";".join(groups).encode()).hexdigest()
    count = Counter(pair for found in links.values() for pair in set(found))
    best = defaultdict(int)
    for (x, _), n in count.items():
        best[x] = max(best[x], n)
    return {
        doc: (*sizes, sum(count[p] == best[p[0]] for p in links[doc]), sum(count[p] for p in links[doc]), digest)
        for doc, (sizes, digest) in rows.items()
    }


@pytest.mark.parametrize("max_broadcast_pairs", [alignment.MAX_BROADCAST_PAIRS, 0])
def test_matches_comparing_all_tokens(spark, odd, scratch, max_broadcast_pairs):
    given = [r.text for r in spark.read.parquet(f"{odd}/documents.parquet").orderBy("doc_id").limit(150).collect()]
    texts = ODD + [text and text[:800] for text in given]
    spark.createDataFrame([(i, text, "clash") for i, text in enumerate(texts)], SCHEMA).write.parquet(f"{scratch}/documents.parquet")
    found = alignment.aligned_documents(spark, scratch, max_broadcast_pairs).collect()
    assert {row.doc_id: tuple(row)[1:] for row in found} == expected(texts)


@pytest.mark.parametrize("steps", [1, 2, 7, 1000])
def test_pieces_of_any_size_give_the_same_overlaps(steps):
    random = np.random.default_rng(3)
    a = np.sort(random.choice(np.arange(1, 3000), 900, replace=False))
    b = np.sort(random.choice(np.arange(1, 3000), 700, replace=False))
    a, b = np.append(a, 3000), np.append(b, 3000)
    whole = alignment.overlaps(a, b, len(a) + len(b))
    assert all((x == y).all() for x, y in zip(whole, alignment.overlaps(a, b, steps), strict=True))
    assert len(whole[0]) == len(a) + len(b) - len({*a} & {*b}) and whole[2][-1] == len({*a} & {*b}) - 1


def test_empty_table(spark, scratch):
    spark.createDataFrame([], SCHEMA).write.parquet(f"{scratch}/documents.parquet")
    assert alignment.aligned_documents(spark, scratch).count() == 0
