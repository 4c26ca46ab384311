"""Chains of references within a table, such as employees and their managers.

Following a chain one step at a time takes as many joins as the longest chain has steps.
Here every row's pointer doubles its reach in each round (a row takes over the pointer of the
row it points to), so a chain of a million steps takes twenty joins. Chains that run into a
circle show by never ending within as many steps as there are rows left.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rivulet.session import stored


def _tops(links: DataFrame) -> DataFrame:
    """``node``, the ``far`` end of its chain, ``steps`` to it, and ``open``: whether the
    chain goes on for ever, in which case ``far`` lies on its circle."""
    goes_on = F.col("up").isNotNull()
    reach = stored(links.select("node", F.coalesce("up", "node").alias("far"), goes_on.cast("long").alias("steps"), goes_on.alias("open")), "chains")
    steps, before, left = 1, None, reach.where("open").count()
    # A long chain has rows at every shorter distance from its end. So when a round finishes
    # none, only circles are left, and once there were more steps than rows all are on them.
    while left and (left != before or steps < left):
        ahead = reach.select(F.col("node").alias("far"), F.col("far").alias("next"), F.col("steps").alias("more"), F.col("open").alias("on"))
        longer = reach.where("open").join(ahead, "far").select("node", F.col("next").alias("far"), (F.col("steps") + F.col("more")).alias("steps"), F.col("on").alias("open"))
        reach = stored(reach.where("NOT open").unionByName(longer), "chains")
        steps, before, left = 2 * steps, left, reach.where("open").count()
    return reach


def _circles(links: DataFrame, members: DataFrame) -> DataFrame:
    """``node`` and ``circle``, its smallest member, of all rows that lie on a circle."""
    reach = stored(links.join(members, "node").select("node", F.col("up").alias("far"), F.col("node").alias("circle")), "circles")
    steps, size = 1, reach.count()
    while steps < size:
        ahead = reach.select(F.col("node").alias("far"), F.col("far").alias("next"), F.col("circle").alias("other"))
        reach = stored(reach.join(ahead, "far").select("node", F.col("next").alias("far"), F.least("circle", "other").alias("circle")), "circles")
        steps *= 2
    return reach.select("node", "circle")


def _sizes(links: DataFrame) -> DataFrame:
    """``node`` and ``size``: how many rows have it on their chain, itself included. No circles."""
    reach = stored(links.select("node", F.col("up").alias("far"), F.lit(1).cast("long").alias("size")), "sizes")
    while not reach.where("far IS NOT NULL").isEmpty():
        below = reach.where("far IS NOT NULL").groupBy("far").agg(F.sum("size").alias("more")).withColumnRenamed("far", "node")
        ahead = reach.where("far IS NOT NULL").select(F.col("node").alias("far"), F.col("far").alias("next"))
        grown = reach.join(below, "node", "left").join(ahead, "far", "left")
        reach = stored(grown.select("node", F.col("next").alias("far"), (F.col("size") + F.coalesce("more", F.lit(0))).alias("size")), "sizes")
    return reach.select("node", "size")


def follow(rows: DataFrame, node: str, parent: str) -> DataFrame:
    """For every row, the end of its chain and the rows below it.

    ``node`` must be unique. A chain ends at a row whose ``parent`` is null or no ``node``.
    Returns ``node``, ``top`` and ``depth`` (null if the chain never ends) and ``below``, the
    number of other rows whose chain reaches this one.
    """
    named = rows.select(F.col(node).alias("node"), F.col(parent).alias("up"))
    known = named.select(F.col("node").alias("up"), F.lit(True).alias("known"))
    links = stored(named.join(known, "up", "left").select("node", F.when(F.col("known"), F.col("up")).alias("up")), "links")
    tops = _tops(links)
    # After that many steps, every unfinished chain stands on its circle.
    circles = _circles(links, tops.where("open").select(F.col("far").alias("node")).distinct())
    cut = links.join(circles, "node", "left")
    sizes = _sizes(cut.select("node", F.when(F.col("circle").isNull(), F.col("up")).alias("up")))
    whole = circles.join(sizes, "node").groupBy("circle").agg(F.sum("size").alias("whole"))
    ends = tops.select("node", F.when(~F.col("open"), F.col("far")).alias("top"), F.when(~F.col("open"), F.col("steps")).alias("depth"))
    found = ends.join(sizes, "node").join(circles.join(whole, "circle").select("node", "whole"), "node", "left")
    return found.select(F.col("node").alias(node), "top", "depth", (F.coalesce("whole", "size") - 1).alias("below"))
