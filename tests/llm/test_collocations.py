"""Collocations against a plain count of all word runs."""

import re
from collections import Counter, defaultdict

from cellar.llm import collocations as co

SCHEMA = "lang string, text string, phrase string"


def expected(rows, min_count=10, reported=2000):
    counts, n_words = defaultdict(Counter), Counter()
    for lang, text in rows:
        lang = "und" if lang is None else lang
        for piece in re.split("[.,;:!?\x0a-\x0d]", re.sub("[A-Z]", lambda found: found[0].lower(), text or "")):
            words = re.findall(r"[^\x20\x09]+", piece)
            n_words[lang] += len(words)
            for size in (1, 2, 3):
                counts[lang].update(tuple(words[i : i + size]) for i in range(len(words) - size + 1))
    found = []
    for lang, count in counts.items():
        longest = Counter()
        for run, a in count.items():
            if len(run) == 3 and a >= min_count:
                for part in (run[:2], run[1:]):
                    longest[part] = max(longest[part], a)
        scored = []
        for run, a in count.items():
            if len(run) > 1 and a >= min_count and not (longest[run] and 100 * longest[run] >= 50 * a):
                cuts = [(count[run[:k]], count[run[k:]]) for k in range(1, len(run))]
                score, _, left, right = min((10**6 * a * a // (l * r), k, l, r) for k, (l, r) in enumerate(cuts))
                scored.append((-score, -a, " ".join(run).encode(), left, right))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(scored)[:reported]):
            found.append((lang, rank + 1, phrase.decode(), -a, left, right, n_words[lang], -score))
    return sorted(found)


def test_matches_a_plain_count(spark, odd, scratch):
    rows = [(r.lang, r.text) for r in spark.read.parquet(f"{odd}/documents.parquet").collect()]
    # Made-up texts: equal words in a row, ties, separators of all kinds, one text far longer than the others.
    rows += [("en", "New York, NEW\tyork new  york.New york\x0bNew york")] * 7 + [(None, "a b c a b c " * 3000), ("x", "one word É é")] * 12
    rows += [("en", None), ("en", ""), (None, None), ("none", " .;\n")]
    spark.createDataFrame([(*row, "clash") for row in rows], SCHEMA).write.parquet(f"{scratch}/documents.parquet")
    assert sorted(map(tuple, co.top_collocations(spark, scratch).collect())) == expected(rows)


def test_chunks_own_every_word_once(spark, monkeypatch):
    text = " ".join(f"w{i * i % 97}" for i in range(5000))
    chunks = co.parse(spark.createDataFrame([("en", text), ("en", text), ("en", "x " + text)], "lang string, text string")).collect()
    owned = sum(row.n * (len(row.chunk.split()) - (0 if row.chunk.endswith("\n") else co.OVERLAP)) for row in chunks)
    assert owned == 15001 and sum(len(row.chunk.split()) for row in chunks) < 5000


def test_scores_of_huge_counts_are_exact(spark):
    big = 999_999_999_999
    row = spark.range(1).select(co.score_of(*(co.F.lit(x) for x in (big - 1, big, big))).alias("score")).first()
    assert row.score == 10**6 * (big - 1) ** 2 // big**2


def test_empty_table(spark):
    assert co.collocations(spark.createDataFrame([], SCHEMA)).count() == 0
