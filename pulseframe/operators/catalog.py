"""Catalog lookups, text search and top-k item lists."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Catalog resource that holds the items of each log resource.
ITEM_RESOURCE = {"activities": "activities", "foods_log": "foods"}
UNIT_RESOURCE = "food_units"
FOODS = "foods"

# Default length of a recent or frequent item list.
TOP_K = 10


def distinct_catalog(catalog: DataFrame) -> DataFrame:
    """One row per (resource, item_id): rows equal in that key are copies."""
    return catalog.dropDuplicates(["resource", "item_id"])


def search_terms(query: str) -> list[str]:
    """The query split on runs of white space, empty pieces dropped, lower-cased."""
    return [t.lower() for t in re.split(r"\s+", query) if t]


def search_catalog(catalog: DataFrame, query: str, resource: str = FOODS) -> DataFrame:
    """Catalog rows of ``resource`` whose lower-cased name contains every query term."""
    terms = F.array(*[F.lit(t) for t in search_terms(query)])
    name = F.lower(F.col("name"))
    return distinct_catalog(catalog).where(
        (F.col("resource") == resource) & F.forall(terms, lambda t: F.contains(name, t))
    )


def item_resource(log_resource: str = "resource") -> F.Column:
    expr = None
    for log, cat in ITEM_RESOURCE.items():
        cond = F.col(log_resource) == log
        expr = F.when(cond, cat) if expr is None else expr.when(cond, cat)
    return expr


def enrich_from_catalog(entries: DataFrame, catalog: DataFrame) -> DataFrame:
    """Add ``item_name`` and, for foods, ``unit_name``; unknown ids give NULL.

    The catalog is a shared listing that does not grow with users; Spark broadcasts it
    while its size allows.
    """
    cat = distinct_catalog(catalog)
    items = cat.select(
        F.col("resource").alias("_cat_resource"),
        F.col("item_id").alias("_item_id"),
        F.col("name").alias("item_name"),
        F.col("unit_id").alias("_unit_id"),
    )
    units = cat.where(F.col("resource") == UNIT_RESOURCE).select(
        F.col("item_id").alias("_unit_key"), F.col("name").alias("unit_name")
    )
    with_items = entries.join(
        items,
        (item_resource() == F.col("_cat_resource")) & (F.col("item_id") == F.col("_item_id")),
        "left",
    )
    food_unit = F.when(F.col("resource") == "foods_log", F.col("_unit_id"))
    return with_items.join(units, food_unit == F.col("_unit_key"), "left").drop(
        "_cat_resource", "_item_id", "_unit_id", "_unit_key"
    )


def _ranked(items: DataFrame, order: list, k: int) -> DataFrame:
    w = Window.partitionBy("user_id", "resource").orderBy(*order)
    return items.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)


def _item_entries(entries: DataFrame) -> DataFrame:
    return entries.where(F.col("resource").isin(list(ITEM_RESOURCE)) & F.col("item_id").isNotNull())


def recent_items(entries: DataFrame, k: int = TOP_K) -> DataFrame:
    """Each user's k most recently logged items per resource, ties by item id.

    Items are aggregated first, so the ranking window sees one row per distinct item.
    """
    last = (
        _item_entries(entries)
        .where(F.col("ts").isNotNull())
        .groupBy("user_id", "resource", "item_id")
        .agg(F.max("ts").alias("last_ts"))
    )
    return _ranked(last, [F.col("last_ts").desc(), F.col("item_id")], k).select(
        "user_id", "resource", "rank", "item_id", "last_ts"
    )


def frequent_items(entries: DataFrame, k: int = TOP_K) -> DataFrame:
    """Each user's k most often logged items per resource, ties by item id."""
    counts = _item_entries(entries).groupBy("user_id", "resource", "item_id").agg(F.count("*").alias("n"))
    return _ranked(counts, [F.col("n").desc(), F.col("item_id")], k).select(
        "user_id", "resource", "rank", "item_id", "n"
    )
