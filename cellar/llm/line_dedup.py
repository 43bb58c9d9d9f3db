"""Remove lines that repeat across documents.

The hashes of all lines are range-partitioned with the document as second key,
so a line found in millions of documents is spread over several ranges.  Each
sorted range streams one row per line and document; the per-line totals need
only one row per range.  The result is not text but a compressed keep bitmap
per document, which is applied to the texts where they lie.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cellar.llm.staging import staged
from cellar.sources.tables import read_table

WHITE_SPACE = " \t\n\u000b\f\r"
MIN_CHARS = 20
MIN_DOCUMENTS = 3
TO_THE_END = 2**31 - 1


def lines_of(text: Column) -> Column:
    return F.split(F.coalesce(text, F.lit("")), "\n", -1)


def line_key(line: Column) -> Column:
    """What makes two lines equal: no outer white space, ASCII letters in lower case."""
    return F.translate(F.btrim(line, F.lit(WHITE_SPACE)), string.ascii_uppercase, string.ascii_lowercase)


def keep_bitmaps(
    docs: DataFrame, min_chars: int = MIN_CHARS, min_documents: int = MIN_DOCUMENTS
) -> DataFrame:
    """Which lines each document keeps, for the documents that lose any.

    A line whose key has ``min_chars`` code points and occurs in
    ``min_documents`` documents stays only in the largest ``doc_id`` that holds
    it (there, every occurrence stays).  Returns doc_id, text_hash, n_dropped
    and keep_runs: the run-length compressed bitmap as (start, length) of each
    run of kept lines.

    Rows sharing a doc_id count as one document, each with its own bitmap.
    Rows without a doc_id count as one document together and keep all lines.
    NULL and empty texts have one empty line.  An empty table gives no rows.
    """
    lines = docs.select(
        "doc_id",
        F.xxhash64("text").alias("text_hash"),
        F.posexplode(F.transform(lines_of(F.col("text")), line_key)).alias("position", "key"),
    ).where(F.char_length("key") >= min_chars)
    found = staged(
        lines.select(
            F.xxhash64("key").alias("h1"),
            F.xxhash64("key", F.lit(1)).alias("h2"),
            "doc_id",
            "text_hash",
            "position",
        ),
        "line_hashes",
    )
    ordered = found.repartitionByRange("h1", "h2", F.desc("doc_id")).sortWithinPartitions(
        "h1", "h2", F.desc("doc_id"), "position"
    )
    by_document = ordered.groupBy("h1", "h2", "doc_id").agg(
        F.collect_list(F.struct("text_hash", "position")).alias("places")
    )
    repeated = (
        by_document.groupBy("h1", "h2")
        .agg(F.count(F.lit(1)).alias("n_documents"), F.max("doc_id").alias("keeper"))
        .where(F.col("n_documents") >= min_documents)
    )
    # Written first, so that the join below reads both sides from plain exchanges and can divide a hot line.
    repeated = staged(repeated, "repeated_lines")
    lost = (
        by_document.join(repeated, ["h1", "h2"])
        .where(F.col("doc_id") < F.col("keeper"))
        .select("doc_id", F.inline("places"))
        .groupBy("doc_id", "text_hash")
        .agg(F.sort_array(F.collect_set("position")).alias("dropped"))
    )
    edges = F.concat(F.array(F.lit(-1)), F.col("dropped"), F.array(F.lit(TO_THE_END)))
    return lost.withColumn("edges", edges).select(
        "doc_id",
        "text_hash",
        F.size("dropped").alias("n_dropped"),
        F.expr(
            "filter(transform(slice(edges, 1, size(edges) - 1),"
            " (edge, i) -> struct(edge + 1 AS start, edges[i + 1] - edge - 1 AS length)),"
            " run -> run.length > 0)"
        ).alias("keep_runs"),
    )


def kept_text(text: Column, keep_runs: Column) -> Column:
    """The text with only the kept lines; unchanged where there is no bitmap."""
    runs = F.transform(keep_runs, lambda run: F.slice(lines_of(text), run.start + 1, run.length))
    return F.when(keep_runs.isNull(), text).otherwise(F.array_join(F.flatten(runs), "\n"))


def with_bitmaps(docs: DataFrame, bitmaps: DataFrame) -> DataFrame:
    """Each row of ``docs`` as ``document``, with n_dropped and keep_runs of its bitmap (NULL if all lines stay)."""
    documents = docs.select(F.struct("*").alias("document"))
    same = (F.col("document.doc_id") == bitmaps.doc_id) & (F.xxhash64("document.text") == bitmaps.text_hash)
    return documents.join(bitmaps, same, "left").select("document", "n_dropped", "keep_runs")


def drop_repeated_lines(docs: DataFrame) -> DataFrame:
    """``docs`` with repeated lines removed from ``text`` and ``n_chars`` brought up to date."""
    rows = with_bitmaps(docs, staged(keep_bitmaps(docs), "keep_bitmaps"))
    columns = {name: F.col("document")[name] for name in docs.columns}
    text = kept_text(columns["text"], F.col("keep_runs"))
    if "n_chars" in columns:
        kept = F.char_length(text).cast("long")
        columns["n_chars"] = F.when(F.col("keep_runs").isNull(), columns["n_chars"]).otherwise(kept)
    columns["text"] = text
    return rows.select(*(column.alias(name) for name, column in columns.items()))


def deduplicated_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: lines before, lines dropped and the SHA-256 of the text that stays."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    text = F.coalesce("document.text", F.lit(""))
    return with_bitmaps(docs, staged(keep_bitmaps(docs), "keep_bitmaps")).select(
        "document.doc_id",
        F.size(lines_of(text)).cast("long").alias("n_lines"),
        F.coalesce("n_dropped", F.lit(0)).cast("long").alias("n_dropped"),
        F.sha2(kept_text(text, F.col("keep_runs")), 256).alias("kept_sha256"),
    )
