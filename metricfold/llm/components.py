"""Connected components of a link table, as a few joins per round on Spark."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from metricfold.context import materialize, new_run_dir


def connected_components(edges: DataFrame, left: str, right: str) -> DataFrame:
    """Smallest reachable node of every node that has a link: columns ``node``, ``component``.

    ``edges`` links ``left`` to ``right``, two columns of one orderable type, in either
    direction; repeated links and links of a node to itself do no harm, links with a null end
    are ignored.  Rounds of two steps (every node hands its larger neighbours, then its smaller
    ones, to the smallest of them) go on until each component is a star.  Each round is written
    to the shared folder, so plans stay short and a lost executor costs one round at most.  A
    node with very many links is only ever one key of a partially aggregated minimum and of a
    join that adaptive execution can split.
    """
    spark = edges.sparkSession
    folder = new_run_dir(spark, "components")
    links = edges.select(F.least(left, right).alias("low"), F.greatest(left, right).alias("high"))
    links = links.filter(F.col(left).isNotNull() & F.col(right).isNotNull() & (F.col("low") < F.col("high")))
    links = materialize(links.distinct(), f"{folder}/0")
    turn = 0
    while not _all_stars(links):
        turn += 1
        links = materialize(_to_smallest(_to_smallest(links, larger=True), larger=False), f"{folder}/{turn}")
    roots = links.select(F.col("low").alias("node"), F.col("low").alias("component")).distinct()
    return links.select(F.col("high").alias("node"), F.col("low").alias("component")).unionByName(roots)


def _all_stars(links: DataFrame) -> bool:
    """Whether every node is either the low end of its links or the high end of a single one."""
    ends = links.select(F.explode(F.array(
        F.struct(F.col("low").alias("node"), F.lit(0).alias("highs"), F.lit(1).alias("lows")),
        F.struct(F.col("high").alias("node"), F.lit(1).alias("highs"), F.lit(0).alias("lows")),
    )).alias("end")).select("end.*")
    nodes = ends.groupBy("node").agg(F.sum("highs").alias("highs"), F.max("lows").alias("lows"))
    return nodes.filter("highs + lows > 1").isEmpty()


def _to_smallest(links: DataFrame, larger: bool) -> DataFrame:
    """Link every node's larger (or smaller) neighbours to the smallest of its neighbourhood."""
    if larger:
        both = links.select(F.col("low").alias("node"), F.col("high").alias("next")).unionByName(
            links.select(F.col("high").alias("node"), F.col("low").alias("next"))
        )
    else:
        both = links.select(F.col("high").alias("node"), F.col("low").alias("next"))
    smallest = both.groupBy("node").agg(F.min("next").alias("next")).select(
        "node", F.least("node", "next").alias("smallest")
    )
    if larger:
        moved = links.select(F.col("low").alias("node"), F.col("high").alias("moves")).join(smallest, "node")
        return moved.select(F.col("smallest").alias("low"), F.col("moves").alias("high")).distinct()
    moved = both.join(smallest, "node").select(F.col("smallest").alias("low"), F.col("next").alias("high"))
    selves = smallest.select(F.col("smallest").alias("low"), F.col("node").alias("high"))
    return moved.filter(F.col("low") < F.col("high")).unionByName(selves).distinct()
