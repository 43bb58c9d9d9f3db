"""Mix sources to target weights by Pareto order sampling.

A source's share of the mix fixes how many copies each of its documents is
expected to give.  The whole part of that number is allocated for certain; the
fractional part is sampled: documents are ranked by their random odds divided
by their inclusion odds and taken in that order until the source has its
words.  All documents of a source have equal odds unless the caller prefers
some of them.  Ranks are first summed in bins, so only the one bin of each source in
which the sample ends is ever sorted.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cellar.llm.staging import staged
from cellar.sources.tables import read_table

SOURCE_WEIGHTS = (3.0, 1.0, 2.0)
MIX_SHARE = 1.5
MAX_COPIES = 2.0
BINS = 4096


def n_words(text: Column) -> Column:
    """Number of runs of anything but ASCII white space; 0 for NULL."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def random_odds(doc_id: Column, seed: int) -> Column:
    """u / (1 - u) for a uniform u in (0, 1) that depends only on the document and the seed."""
    u = (F.shiftrightunsigned(F.xxhash64(doc_id, F.lit(seed)), 12) + F.lit(0.5)) / F.lit(float(2**52))
    return u / (1 - u)


def relative_odds(odds: Column) -> Column:
    """Inclusion odds relative to the source's others, within 1e-9 to 1e9; 1 for NULL and NaN."""
    known = F.coalesce(F.nanvl(odds.cast("double"), F.lit(1.0)), F.lit(1.0))
    return F.greatest(F.least(known, F.lit(1e9)), F.lit(1e-9))


def source_targets(
    sizes: DataFrame,
    weights: tuple[float, ...] = SOURCE_WEIGHTS,
    mix_share: float = MIX_SHARE,
    max_copies: float = MAX_COPIES,
) -> DataFrame:
    """Words that each source gives to the mix.

    Sources in code point order (NULL last) take the weights in turn and share
    ``mix_share`` times all words.  No source gives more than ``max_copies``
    times its words; what it cannot give goes to the others by weight.  With
    sources ordered by limit over weight, those at their limit come first, so
    one running sum finds the common level of the rest.
    """
    sources = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    everything = Window.partitionBy()
    turn = F.row_number().over(Window.orderBy(F.col("source").isNull(), "source")) - 1
    sources = (
        sources.withColumn("turn", turn)
        .withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), (F.col("turn") % len(weights) + 1).cast("int")))
        .withColumn("limit", F.col("source_size") * F.lit(float(max_copies)))
        .withColumn("total", F.sum("source_size").over(everything) * F.lit(float(mix_share)))
    )
    by_limit = Window.orderBy(F.col("limit") / F.col("weight"), "turn")
    before = by_limit.rowsBetween(Window.unboundedPreceding, -1)
    left = F.col("total") - F.coalesce(F.sum("limit").over(before), F.lit(0.0))
    weight_left = F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before), F.lit(0.0))
    sources = sources.withColumn("level", left / weight_left).withColumn(
        "limited", F.col("weight") * F.col("level") >= F.col("limit")
    )
    level = F.min(F.when(~F.col("limited"), F.struct(F.col("limit") / F.col("weight"), "turn", "level"))).over(everything)
    return sources.select(
        "source",
        "source_size",
        F.when(F.col("limited"), F.col("limit")).otherwise(F.col("weight") * level["level"]).alias("target"),
    )


def sampling_plan(sizes: DataFrame, targets: DataFrame, seed: int = 0) -> DataFrame:
    """Per source: certain copies of each document and where its sample of one more copy ends.

    The sample holds the documents up to the one that brings the source's
    words nearest to its target.
    """
    plan = targets.withColumn(
        "copies", F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(F.lit(0.0))
    ).select(
        "source", "source_size", "target",
        F.floor("copies").alias("whole_copies"),
        (F.col("copies") - F.floor("copies")).alias("inclusion"),
    )
    plan = staged(plan, "mix_targets")
    ranked = ranked_documents(sizes, plan, seed).where(F.col("inclusion") > 0)
    wanted = F.col("target") - F.col("whole_copies") * F.col("source_size")
    along = Window.partitionBy("source").orderBy("bin")
    last_bins = (
        ranked.groupBy("source", "bin", wanted.alias("wanted"))
        .agg(F.sum("size").alias("words"))
        .withColumn("words_before", F.sum("words").over(along) - F.col("words"))
        .where((F.col("words_before") <= F.col("wanted")) & (F.col("wanted") < F.col("words_before") + F.col("words")))
        .select(F.col("source").alias("_source"), F.col("bin").alias("last_bin"), "wanted", "words_before")
    )
    in_order = Window.partitionBy("_source").orderBy("rank", "doc_id", "size").rowsBetween(Window.unboundedPreceding, 0)
    ends = (
        ranked.join(last_bins, ranked.source.eqNullSafe(last_bins._source) & (ranked.bin == last_bins.last_bin))
        .withColumn("reached", F.col("words_before") + F.sum("size").over(in_order) - F.col("size") / 2)
        .groupBy("_source", "last_bin")
        .agg(F.max(F.when(F.col("reached") <= F.col("wanted"), F.struct("rank", "doc_id", "size"))).alias("last"))
    )
    return staged(plan.join(ends, plan.source.eqNullSafe(ends._source), "left").drop("_source"), "mix_plan")


def ranked_documents(docs: DataFrame, plan: DataFrame, seed: int) -> DataFrame:
    """``docs`` with their source's plan, Pareto rank and the bin of that rank.

    A column ``odds`` of ``docs`` prefers some documents of a source to others:
    one with twice the odds is sampled with twice the inclusion odds.
    """
    plan = plan.withColumnRenamed("source", "_plan_source")
    inclusion_odds = F.col("inclusion") / (1 - F.col("inclusion"))
    if "odds" in docs.columns:
        inclusion_odds = inclusion_odds * relative_odds(F.col("odds"))
    return (
        docs.join(plan, docs.source.eqNullSafe(plan._plan_source))
        .drop("_plan_source")
        .withColumn("rank", F.when(F.col("inclusion") > 0, random_odds(F.col("doc_id"), seed) / inclusion_odds))
        .withColumn("bin", F.floor(F.col("rank") / (1 + F.col("rank")) * BINS))
    )


def mixed(docs: DataFrame, plan: DataFrame, seed: int = 0) -> DataFrame:
    """``docs`` (with their ``size``) and the number of ``mix_copies`` each gives."""
    sampled = (F.col("bin") < F.col("last_bin")) | (
        (F.col("bin") == F.col("last_bin")) & (F.struct("rank", "doc_id", "size") <= F.col("last"))
    )
    return ranked_documents(docs, plan, seed).withColumn(
        "mix_copies",
        F.col("whole_copies") + F.when(F.coalesce(sampled, F.lit(False)), F.lit(1)).otherwise(F.lit(0)),
    )


def mix_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words that the mix takes from every document.

    Reruns agree, whatever the partitioning.  Rows without a source form one
    source; NULL and empty texts have size 0 and give nothing; repeated rows
    are sampled together.  An empty table gives no rows.
    """
    docs = read_table(spark, tables_dir, "documents")
    sizes = staged(docs.select("doc_id", "source", n_words(F.col("text")).alias("size")), "document_sizes")
    plan = sampling_plan(sizes, source_targets(sizes))
    return mixed(sizes, plan).select(
        "doc_id", "size", "source_size", "target", (F.col("mix_copies") * F.col("size")).cast("long").alias("taken")
    )


def mix_documents(docs: DataFrame, odds: Column | None = None) -> DataFrame:
    """The documents of the mix with ``mix_copies``, how often each is to be read.

    ``odds`` are the documents' inclusion odds relative to others of their
    source, equal by default.  A column ``mix_copies`` from an earlier mix is
    replaced.
    """
    odds = F.lit(1.0) if odds is None else odds
    docs = docs.drop("mix_copies")
    sized = docs.select(
        "doc_id", "source", n_words(F.col("text")).alias("size"), odds.alias("odds"), F.struct("*").alias("document")
    )
    sizes = staged(sized.drop("document"), "document_sizes")
    plan = sampling_plan(sizes, source_targets(sizes))
    chosen = mixed(sized, plan).where(F.col("mix_copies") > 0)
    return chosen.select("document.*", F.col("mix_copies").cast("int").alias("mix_copies"))
