"""Connected components of a large undirected graph, as DataFrame joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyroll.session import shared_dir


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component): the smallest node that each node of the edges reaches.

    edges: a, b (whole numbers, no nulls), in any order and number. Each round links every
    node's larger neighbours to its smallest one, then the smaller ones as well, which never
    joins or parts components and ends in stars. Both steps keep as many edges as there are at
    most, and group by mergeable minima, so a node with very many neighbours is no hot spot:
    its edges are joined with one row that Spark can split or copy.
    """
    shared_dir(edges.sparkSession)
    links = _oriented(edges.select("a", "b")).checkpoint()
    while True:
        links = _oriented(_to_least(links, larger=True))
        stars = _oriented(_to_least(links, larger=False)).checkpoint()
        # in a forest of stars no node is both a centre and a leaf, nor a leaf of two centres
        leaves = stars.groupBy("a").agg(F.count("*").alias("n"))
        open_ends = leaves.where("n > 1").select("a").union(stars.select("b").join(leaves.select(F.col("a").alias("b")), "b", "left_semi"))
        links = stars
        if open_ends.isEmpty():
            break
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).union(links.select("b", "b")).distinct()


def _oriented(edges: DataFrame) -> DataFrame:
    """Each edge once, from its larger to its smaller end."""
    return edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()


def _to_least(links: DataFrame, larger: bool) -> DataFrame:
    """Link the larger (or the smaller) neighbours of each node, and it, to the least of them."""
    both = links.union(links.select("b", "a")) if larger else links
    least = both.groupBy("a").agg(F.min("b").alias("least")).select("a", F.least("a", "least").alias("least"))
    joined = both.join(least, "a")
    if larger:
        return joined.where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
    return joined.select(F.col("b").alias("a"), F.col("least").alias("b")).union(least.select("a", "least"))
