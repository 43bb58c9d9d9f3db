"""Operators for training data, against brute force or exact round trips on small made-up rows."""

import gzip
import hashlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest

from cellar.llm import chat, decontamination, line_dedup, mixing, near_duplicates, neighbours, resampling, url_rules, warc, wrappers
from cellar.llm.words import STEP

DOCS = "doc_id long, text string, source string, rank int"
LONG = "A line that is long enough to count"


def words(seed: int, n: int) -> list[str]:
    return [f"w{x}" for x in np.random.default_rng(seed).integers(0, 5000, n)]


def test_line_dedup_matches_brute_force(spark):
    rows = [(1, f"{LONG}\nown\n{LONG}", "a", 1), (2, f" {LONG.upper()}\t\nshort", "a", 1), (3, f"{LONG}\nx\n{LONG}", None, 1),
            (4, None, "a", 1), (5, "", "a", 1), (None, LONG, "a", 1), (6, "short\nshort", "b", 1)]
    kept = {r.doc_id: r.text for r in line_dedup.drop_repeated_lines(spark.createDataFrame(rows, DOCS)).collect()}
    assert kept == {1: "own", 2: "short", 3: rows[2][1], 4: None, 5: "", None: LONG, 6: "short\nshort"}
    assert line_dedup.drop_repeated_lines(spark.createDataFrame([], DOCS)).count() == 0


def test_mix_reaches_targets(spark):
    rows = [(i, "w " * (1 + i % 7), f"s{i % 4}" if i % 5 else None, 1) for i in range(400)] + [(900, None, "s1", 1)]
    sizes = spark.createDataFrame(rows, DOCS).select("doc_id", "source", mixing.n_words(mixing.F.col("text")).alias("size"))
    plan = mixing.sampling_plan(sizes, mixing.source_targets(sizes))
    taken, total, target = defaultdict(int), defaultdict(int), {}
    for r in mixing.mixed(sizes, plan).collect():
        assert r.mix_copies <= 2
        taken[r.source] += r.mix_copies * r["size"]
        total[r.source] += r["size"]
        target[r.source] = r.target
    level, weights = dict.fromkeys(total, 0.0), dict(zip(sorted(total, key=lambda s: (s is None, s or "")), (3, 1, 2, 3, 1), strict=True))
    free, left = set(total), 1.5 * sum(total.values())
    while free and left > 1e-9:
        share = {s: left * weights[s] / sum(weights[x] for x in free) for s in free}
        left = 0.0
        for s in list(free):
            level[s] += share[s]
            if level[s] > 2 * total[s]:
                left += level[s] - 2 * total[s]
                level[s] = 2.0 * total[s]
                free.discard(s)
    assert target == pytest.approx(level)
    assert all(abs(taken[s] - target[s]) <= 7 for s in total)


def test_a_mix_can_be_mixed_again(spark):
    docs = spark.createDataFrame([(i, "w " * 5, f"s{i % 3}", 1) for i in range(60)], DOCS)
    again = mixing.mix_documents(mixing.mix_documents(docs))
    assert again.columns == [*docs.columns, "mix_copies"] and again.count() > 0


def test_chat_round_trip(spark):
    # Made-up turns, some of them full of control strings.
    nasty = "<|turn|>x</s> <\\|end|> [INST] ok [/INST] <\\\\</s>\n"
    rows = [(1, 0, "user", nasty), (1, 1, "assistant", nasty), (1, 2, "a\n%0A<|end|>", None), (1, 3, "assistant", "é"), (2, 0, None, "")]
    table = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    found = {r.conv_id: r for r in chat.conversation_digests(table).collect()}
    said = "".join(f"{role or ''}\n{text or ''}\n" for conv, _, role, text in rows if conv == 1)
    assert found[1].turns_sha256 == hashlib.sha256(said.encode()).hexdigest()
    assert found[1].loss_sha256 == hashlib.sha256((nasty + "é").encode()).hexdigest()
    assert (found[1].n_turns, found[1].loss_chars, found[2].n_turns) == (4, len(nasty) + 1, 1)


def test_chat_attachments(spark):
    parts = [("text", "see ", None, None, None, None, None), ("image", None, "i.png", 56, 29, None, None), ("audio", None, "a.wav", None, None, 2.0, None)]
    row = chat.format_conversations(spark.createDataFrame([(1, 0, "user", parts)], f"conv_id long, turn long, role string, parts array<{chat.PART}>")).first()
    assert row.formatted == "<|turn|>user\nsee <|image|><|audio|><|end|>"
    assert [tuple(a) for a in row.attachments] == [("i.png", "image", 4), ("a.wav", "audio", 50)]


def test_url_rules(spark):
    urls = ["http://WWW.Example.com/en/1", "http://example.com/en/1", "https://a.example.com/en", "http://x.net/fr/?q", "http://x.net", "none", None]
    rows = url_rules.judge_urls(spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")).orderBy("page_id").collect()
    assert [r.rule for r in rows] == ["www.example.com/en/", "example.com/en/", "com/", "net/fr/", None, None, None]
    assert [r.verdict for r in rows] == ["allow", "block", "allow", "block", "allow", "allow", "allow"]


def test_archives_round_trip(spark, scratch):
    long = "é WARC/1.1\r\n text " * 5000
    pages = [(3, "http://a/", long), (1, "http://b/\r\nX: y", long), (2, "u", None), (5, None, ""), (4, "u", "one")]
    table = spark.createDataFrame(pages, "page_id long, url string, html string")
    warc.write_archives(table, f"{scratch}/pages", segment_bytes=1000)
    found = {r.page_id: r for r in warc.read_archives(spark, f"{scratch}/pages").collect()}
    assert bytes(found[1].payload).decode() == long and all(r.complete for r in found.values())
    assert {i: r.refers_to for i, r in found.items()} == {1: None, 2: None, 3: 1, 4: None, 5: 2}
    assert found[3].payload_bytes == len(long.encode()) and found[3].payload_digest == found[1].payload_digest


def test_wrapper_drops_template_and_furniture(spark):
    page = "<body><div class=x>Same on all</div><nav>menu {0}</nav><div class=text><p>Body &amp; {0}<p>two<br>lines</div><div id=comments>hi {0}</div></body><"
    rows = [(i, f"http://h/{i}", page.format(i)) for i in range(6)] + [(9, None, None)]
    found = {r.page_id: r.text for r in wrappers.extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    # One slot holds both paragraphs; only the constant second one is template.
    assert found == {**{i: f"Body & {i}" for i in range(6)}, 9: ""}


def test_copies_of_a_page_do_not_make_it_template(spark):
    page = "<body><div class=x>Same on all</div><div class=text><p>{0}</div></body>"
    texts = ["Copied"] * 40 + [f"Own {i}" for i in range(7)]
    rows = [(i, f"http://h/{i}", page.format(text)) for i, text in enumerate(texts)]
    rows.append((99, "http://h/99", "<body><div class=x>Only here</div><div class=text><p>Last</div></body>"))
    found = {r.page_id: r.text for r in wrappers.extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert found == {**dict(enumerate(texts)), 99: "Only here\n\nLast"}


@pytest.mark.parametrize("names", ["layout with-sidebar", "container no-sidebar", "site has-header", "page-with-comments", "sidebar-right"])
@pytest.mark.parametrize("body", ["<article>{}</article>", "<main>{}</main>", "<h1>Head</h1>{}", "{}"])
def test_names_of_a_layout_do_not_hide_the_article(names, body):
    page = f"<body><div>Top</div><div class='{names}'>{body.format('<p>The text of the page')}<div class=sidebar>Links</div></div></body>"
    assert [text for text in wrappers.main_text(page).split("\n\n") if text != "Head"] == ["Top", "The text of the page"]


@pytest.mark.parametrize("silent", ["<script>x('</p>')</script>", "<style>p{}</style>", "<svg><g><text>x</text></g></svg>", "<button>x <b>y</b></button>", "<select><option>x<option>y</select>"])
def test_silent_elements_do_not_end_a_block(silent):
    assert wrappers.main_text(f"<article><p>one {silent}two</p><p>three{silent}</p>{silent}<p>four</article>") == "one two\n\nthree\n\nfour"


@pytest.mark.parametrize("marks", ['class="commentlist"', 'id="CommentList"', 'class="disqus_thread"', 'class="cookiebar"', 'id="commentForm"'])
def test_names_of_comments_and_notices(marks):
    assert wrappers.main_text(f"<article><h1>Head</h1><p>Text</p></article><div {marks}><p>Not this</p></div>") == "Head\n\nText"


def test_names_drop_no_content_inside_an_article():
    page = "<article><p>Text<table class='search results'><tr><td>a cell</table><p class=notice>More</p><div class=ad>Buy</div></article>"
    assert wrappers.main_text(page) == "Text\n\na cell\n\nMore"


def gzip_archive(records: list[tuple[str, bytes]]) -> bytes:
    """Records of the given version, each compressed on its own."""
    pieces = []
    for number, (version, block) in enumerate(records):
        head = f"WARC/{version}\r\nWARC-Type: resource\r\nWARC-Record-ID: <r{number}>\r\nContent-Length: {len(block)}\r\n\r\n"
        pieces.append(gzip.compress(head.encode() + block + b"\r\n\r\n"))
    return b"".join(pieces)


def test_archives_of_any_version_give_all_records(spark, scratch):
    # Made-up blocks, some of which look like the beginning of a record.
    blocks = [b"", b"one", b"WARC/1.0\r\nContent-Length: 1\r\n\r\nx", b"two WARC/1.", b"\r\n\r\n", b"last"]
    with open(f"{scratch}/a.warc.gz", "wb") as file:
        file.write(gzip_archive([("1.0" if k % 3 else "1.1", b"HTTP/1.1 200 OK\r\n\r\n" + block) for k, block in enumerate(blocks)]))
    found = warc.read_archives(spark, scratch).collect()
    assert sorted(bytes(r.payload) for r in found) == sorted(blocks)


@pytest.mark.parametrize("pieces", [[b"", b"0\r\nContent-Length: 1\r\n\r\nxy\r\n\r\n"], [b"0\r\nContent-Length: 9\r\n\r\nx"], [b"no archive"]])
def test_broken_archives_are_refused(pieces):
    with pytest.raises(ValueError):
        list(warc.whole_records(pieces))


def test_comments_longer_than_the_article_are_left_out():
    page = "<main><article><p>Short</article><div id=comments><article class=comment>A long comment</article></div></main>"
    assert wrappers.main_text(page) == "Short"


def test_neighbours_recall_and_ties(spark):
    vectors = np.random.default_rng(1).normal(size=(6000, 16)).astype(np.float32)
    vectors[100:160] = vectors[100]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(7000, None), (7001, [0.0] * 16), (7002, [float("nan")] * 16)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    found = defaultdict(list)
    for r in neighbours.nearest_neighbours(table, table.where("vec_id % 100 = 0")).orderBy("query_id", "rank").collect():
        found[r.query_id].append(r.vec_id)
    exact, hits = vectors.astype(float), 0
    for query, near in found.items():
        scores = exact @ exact[query]
        scores[query] = -np.inf
        hits += len(set(np.lexsort((np.arange(6000), -scores))[:20]) & set(near))
    assert len(found) == 60 and all(len(near) == 20 for near in found.values()) and hits >= 0.9 * 1200


@pytest.mark.parametrize("kind", ["clustered", "random", "of varying length"])
def test_neighbours_of_large_tables(spark, kind):
    """Most vectors lie outside the sample, so neighbours come from the probed lists."""
    random = np.random.default_rng(4)
    vectors = random.normal(size=(30_000, 32))
    if kind == "clustered":
        vectors = random.normal(size=(200, 32))[random.integers(0, 200, len(vectors))] + 0.2 * vectors
    if kind == "of varying length":
        vectors *= random.lognormal(sigma=0.5, size=(len(vectors), 1))
    vectors = vectors.astype(np.float32)
    table = spark.createDataFrame(pa.table({"vec_id": np.arange(len(vectors)), "embedding": pa.array(list(vectors), pa.list_(pa.float32()))})).repartition(8).cache()
    found = defaultdict(set)
    for r in neighbours.nearest_neighbours(table, table.where("vec_id % 200 = 0")).collect():
        found[r.query_id].add(r.vec_id)
    exact, hits = vectors.astype(float), 0
    for query, near in found.items():
        scores = exact @ exact[query]
        scores[query] = -np.inf
        hits += len(near & set(np.argsort(-scores)[:20].tolist()))
        assert len(near) == 20
    assert len(found) == 150 and hits >= 0.98 * 150 * 20


@pytest.mark.parametrize("block", [2, 1024])
def test_near_duplicates_match_brute_force(spark, monkeypatch, block):
    monkeypatch.setattr(near_duplicates, "BLOCK", block)
    rows = []
    for group in range(12):
        base = words(group, 120)
        for copy in range(6):
            text = list(base)
            for at in np.random.default_rng(100 * group + copy).integers(0, 120, copy):
                text[at] = "changed"
            rows.append((len(rows), " ".join(text), "a", 1))
    rows += [(500, rows[0][1], "a", 1), (501, None, "a", 1), (502, None, "a", 1), (503, "", "a", 1), (504, "two words", "a", 1), (505, "two words", "a", 1)]
    runs = {i: {tuple(w[k : k + 5]) for k in range(len(w) - 4)} for i, t, *_ in rows if len(w := (t or "").split()) > 4}
    label = {i: i for i, *_ in rows} | {505: 504}
    for _ in range(10):
        for a in runs:
            for b in runs:
                if len(runs[a] & runs[b]) >= 0.8 * len(runs[a] | runs[b]):
                    label[a] = label[b] = min(label[a], label[b])
    found = {r.doc_id: r.group_id for r in near_duplicates.near_duplicate_groups(spark.createDataFrame(rows, DOCS)).collect()}
    assert found == label


def test_leaks_are_found_and_clean_documents_left(spark):
    items = [(i, " ".join(words(1000 + i, 40)) + ".") for i in range(20)]
    rows = [(i, " ".join(words(i, 300)), "a", 1) for i in range(100)]
    for i in range(0, 20, 2):
        text = rows[i][1].split()
        leak = items[i][1].split()
        leak[5:8] = ["reworded"]
        rows[i] = (i, " ".join(text[:77] + leak + text[77:]), "a", 1)
    rows += [(200, None, "a", 1), (201, "", "a", 1)]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    found = {(r.doc_id, r.item_id) for r in decontamination.find_leaks(spark.createDataFrame(rows, DOCS), benchmark).collect()}
    assert found == {(i, i) for i in range(0, 20, 2)}


def test_exact_copies_are_found_in_a_large_benchmark(spark):
    items = [(i, " ".join(words(10_000 + i, 40)) + ".") for i in range(2000)]
    rows = [(i, " ".join([*words(i, 77), items[i * 10][1], *words(3000 + i, 77)]), "a", 1) for i in range(200)]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    found = {(r.doc_id, r.item_id) for r in decontamination.find_leaks(spark.createDataFrame(rows, DOCS), benchmark).collect()}
    assert found == {(i, i * 10) for i in range(200)}


def test_resampling_on_held_out_documents(spark):
    good = [(i, " ".join(words(i, 200)), "a", 1) for i in range(400)]
    junk = [(1000 + i, " ".join(f"junk{w[-1]}" for w in words(i, 200)), "a", 1) for i in range(100)]
    docs = spark.createDataFrame([*good, *junk, (2000, None, "a", 1), (2001, " ", "a", 1)], DOCS)
    targets = docs.where("doc_id < 200").select("doc_id")
    kept = {r.document.doc_id for r in resampling.resample(docs, targets).collect()}
    assert len([i for i in kept if 200 <= i < 400]) >= 180 and not [i for i in kept if i >= 1000]


def test_blocks_join_what_leaders_left_apart(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "BLOCK", 3)
    monkeypatch.setattr(near_duplicates, "verified", lambda pairs, texts: pairs.limit(0))
    rows = []
    for copy in range(8):
        text = words(5, 200)
        text[25 * copy : 25 * copy + 3] = ["changed"] * 3
        text[25 * ((copy + 1) % 8)] = "other"
        rows.append((copy, " ".join(text), "a", 1))
    found = {r.group_id for r in near_duplicates.near_duplicate_groups(spark.createDataFrame(rows, DOCS)).collect()}
    assert found == {0}


def test_a_huge_group_with_strays_is_hardly_copied(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "BLOCK", 10)
    rows = [(7, 0, i, 5, 0) for i in range(200)] + [(7, 0, 1000 + i, 5, 1000 + i) for i in range(3)] + [(8, 1, i, 5, 0) for i in range(50)]
    placed = spark.createDataFrame(rows, "bucket long, band int, doc_id long, own_words int, label long")
    spread = near_duplicates.block_pairs(placed).collect()
    # Members of the group meet one block of strays; strays meet 20 blocks and their own.
    assert len(spread) == 200 + 3 * 21
    met = defaultdict(set)
    for r in spread:
        met[r.i, r.j].add(r.doc_id)
    pairs = {(a, b) for ids in met.values() for a in ids for b in ids}
    assert all((a, 1000 + k) in pairs for a in [*range(200), 1000, 1001, 1002] for k in range(3))


def test_inclusion_follows_the_odds_of_documents(spark):
    rows = [(i, "word", "a", i % 2) for i in range(6000)]
    sizes = spark.createDataFrame(rows, DOCS).selectExpr("doc_id", "source", "1L AS size", "IF(rank = 1, 4D, 1D) AS odds")
    plan = mixing.sampling_plan(sizes, mixing.source_targets(sizes, mix_share=0.5))
    taken = [0, 0]
    for r in mixing.mixed(sizes, plan).collect():
        taken[r.doc_id % 2] += r.mix_copies
    # Odds of 1/2 and 2 give shares of 1/3 and 2/3, half of all documents together.
    assert abs(sum(taken) - 3000) <= 1
    assert abs(taken[0] / 3000 - 1 / 3) < 0.04 and abs(taken[1] / 3000 - 2 / 3) < 0.04


def test_resampling_models_match_plain_counts(spark):
    texts = [(" ".join(words(i, 30)), i % 3 == 0) for i in range(40)] + [("", True), ("alone", False)]
    docs = spark.createDataFrame(texts, "text string, target boolean")
    docs = docs.select(resampling.word_hashes(docs.text).alias("words"), "target")
    every, target = [Counter(), Counter()], [Counter(), Counter()]
    for r in docs.collect():
        own = [w % 2**64 for w in r.words]
        pairs = [(a * int(STEP) + b) % 2**64 for a, b in zip(own, own[1:])] or own
        for k, grams in enumerate((own, pairs)):
            found = Counter(g % resampling.BUCKETS[k] for g in grams)
            every[k] += found
            target[k] += found if r.target else Counter()
    for k, ratios in enumerate(resampling.log_ratios(docs)):
        n = resampling.BUCKETS[k]
        totals = [sum(c[k].values()) + n * resampling.PSEUDO_COUNT for c in (target, every)]
        for bucket in every[k]:
            shares = [(c[k][bucket] + resampling.PSEUDO_COUNT) / total for c, total in zip((target, every), totals, strict=True)]
            assert abs(ratios[bucket] - np.log(shares[0] / shares[1])) < 1e-4
