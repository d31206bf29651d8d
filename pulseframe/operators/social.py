"""Friend graph (one hop) and friends leaderboards."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def friend_edges(memberships: DataFrame) -> DataFrame:
    """Current friendships in both directions, self-friendship dropped, duplicates collapsed."""
    user, friend = F.col("user_id"), F.col("item_id")
    both = F.array(
        F.struct(user.alias("user_id"), friend.alias("friend_id")), F.struct(friend.alias("user_id"), user.alias("friend_id"))
    )
    return memberships.where((F.col("resource") == "friends") & (user != friend)).select(F.inline(both)).distinct()


def leaderboard(edges: DataFrame, totals: DataFrame, value: str = "steps") -> DataFrame:
    """Rank each viewer and their friends by ``value``; ties share a rank, no data counts 0.

    A rank is one plus the number of board members with a strictly greater value.
    It is computed on each board's histogram of values (one row per distinct value,
    pre-aggregated before the shuffle) and joined back, so a viewer with a very
    large friend list is ranked without putting the whole board in one window.
    """
    # Each edge puts the friend and the viewer on the board; the viewer stands there once.
    members = F.explode(F.array("friend_id", "user_id"))
    board = edges.select(F.col("user_id").alias("viewer_id"), members.alias("member")).distinct()
    board = board.withColumnRenamed("member", "user_id")
    scored = board.join(totals, "user_id", "left").withColumn(value, F.coalesce(F.col(value), F.lit(0)))
    histogram = scored.groupBy("viewer_id", value).agg(F.count("*").alias("_n"))
    higher = Window.partitionBy("viewer_id").orderBy(F.col(value).desc()).rowsBetween(Window.unboundedPreceding, -1)
    ranks = histogram.select(
        "viewer_id", value, (F.coalesce(F.sum("_n").over(higher), F.lit(0)) + 1).cast("int").alias("rank")
    )
    return scored.join(ranks, ["viewer_id", value]).select("viewer_id", "user_id", value, "rank")
