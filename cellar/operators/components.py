"""Groups of rows that are connected through shared keys.

Rows that share a key are linked to the smallest row with that key, so a key
held by a third of all rows costs one link a row, not one a pair.  Links are
then contracted towards the smallest member of each group: every step links all
larger neighbours of a row to its smallest one, then all smaller ones, which
takes a number of steps that grows with the logarithm of the longest chain.
Links are written between steps, so each join reads plain tables that Spark can
divide where a row has very many links.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellar.session import work_dir
from cellar.sources.storage import round_trip

LINKS = ["row", "other"]


def links_by_key(rows: DataFrame, id_column: str, keys: list[str]) -> DataFrame:
    """A link from each row to the smallest row with equal ``keys``; rows that are the smallest have none."""
    smallest = rows.groupBy(*keys).agg(F.min(id_column).alias("other"))
    return rows.join(smallest, keys).select(F.col(id_column).alias("row"), "other").where("row != other")


def connected_groups(rows: DataFrame, id_column: str, link_keys: list[list[str]]) -> DataFrame:
    """For every row that shares a key with another: ``row`` and ``group_id``, the smallest row it is connected to.

    ``id_column`` must be unique, ``link_keys`` must not be NULL.  Each list of
    ``link_keys`` links the rows with equal values in all its columns.
    """
    spark = rows.sparkSession
    links = links_by_key(rows, id_column, link_keys[0])
    for keys in link_keys[1:]:
        links = links.union(links_by_key(rows, id_column, keys))
    links = round_trip(spark, links.distinct(), work_dir(spark, "links"))
    seen = None
    while (state := _fingerprint(links)) != seen:
        seen = state
        links = _contracted(_contracted(links, larger=True), larger=False)
    return links.select("row", F.col("other").alias("group_id"))


def _contracted(links: DataFrame, larger: bool) -> DataFrame:
    """Link the larger (or the smaller) neighbours of each row, and the row itself, to its smallest neighbour."""
    spark = links.sparkSession
    around = links.union(links.select("other", "row")) if larger else links
    smallest = around.groupBy("row").agg(F.least(F.min("other"), F.col("row")).alias("smallest"))
    smallest = round_trip(spark, smallest, work_dir(spark, "smallest_neighbours"))
    moved = around.join(smallest, "row")
    if larger:
        found = moved.where("other > row").select(F.col("other").alias("row"), F.col("smallest").alias("other"))
    else:
        found = moved.select(F.col("other").alias("row"), F.col("smallest").alias("other")).union(
            smallest.select("row", F.col("smallest").alias("other"))
        )
    return round_trip(spark, found.where("row != other").distinct(), work_dir(spark, "links"))


def _fingerprint(links: DataFrame) -> tuple:
    """Equal for equal sets of links."""
    hashed = F.xxhash64("row", "other")
    return tuple(links.agg(F.count(F.lit(1)), F.bit_xor(hashed), F.sum(F.shiftright(hashed, 20))).first())
