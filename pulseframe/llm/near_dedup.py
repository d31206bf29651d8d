"""Groups of near-identical documents, by MinHash with tensored banding and exact verification.

Two documents are linked if the Jaccard similarity of their sets of word shingles reaches a
threshold. Locality-sensitive hashing wants many tables, each with a key of several minhashes.
Here two small collections of half keys are computed, and every pair of halves makes a table:
t + t halves give t * t tables, so the minhashes cost about the square root of what they would.

Documents in one bucket are not compared pair by pair at first, as one group of copies may hold a
large part of the corpus. Each bucket elects the document that meets the most others as its centre,
and all members are compared with that one, on their full sets. That joins groups of copies, and
buckets whose members already hang together through links are settled.

Members that are unlike their centre can still be like each other. So in every bucket that is not
settled, all pairs that no links join yet are looked at. Most of them are ruled out by a few words
of bits, which give a lower bound for the number of shingles that only one of the two has; the
others are compared on their full sets. Thus every pair that meets in a table is decided.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pulseframe.llm import words
from pulseframe.llm.storage import discard, stored

#: Minhashes of a half key; a table key has twice as many.
HALF_KEY_HASHES = 2
#: Share of the pairs just at the threshold that may meet in no table.
MISSED = 1e-4
#: Bits that tell sets apart: each says whether an odd number of a set's shingles fall on it.
PARITY_BITS = 512
#: Members of a bucket that are looked at together; of larger buckets, every two blocks of so many.
BLOCK = 2000
_LAST_ID = (1 << 63) - 1

_SKETCH = "doc long, n_shingles long, same_a long, same_b long, parity binary, left array<long>, right array<long>"


def half_keys(threshold: float) -> int:
    """Half keys on each side, so that a pair at the threshold misses all tables as rarely as MISSED."""
    hit = threshold**HALF_KEY_HASHES
    return 1 if hit >= 1 else max(1, math.ceil(math.log(MISSED / 2) / math.log(1 - hit)))


def _id(docs: DataFrame) -> Column:
    """Rows without an id count as the last document."""
    return F.coalesce(docs["doc_id"].cast("long"), F.lit(_LAST_ID))


def _shingles(texts: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the shingles of all texts, repeats included, and how many each text has."""
    text = words.split(texts, lower=True)
    counts = text.counts
    number = np.where(counts >= size, counts - size + 1, np.minimum(counts, 1))
    owner = np.repeat(np.arange(len(counts)), number)
    start = np.arange(len(owner)) - np.repeat(np.cumsum(number) - number, number) + text.first[owner]
    return words.run_hashes(text.hash, start, np.minimum(start + size, text.first[owner + 1])), number


def _parity(shingles: np.ndarray) -> bytes:
    place = words.mix(shingles) % np.uint64(PARITY_BITS)
    return np.packbits(np.bincount(place.astype(np.int64), minlength=PARITY_BITS) & 1).tobytes()


def _sketches(size: int, halves: int):
    number = 2 * halves * HALF_KEY_HASHES
    seeds = words.mix(np.arange(1, 2 * number + 1, dtype=np.uint64))
    flips, factors = seeds[:number], seeds[number:] | np.uint64(1)

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in words.chunks(batch, "text"):
                hashes, counts = _shingles(part.column("text"), size)
                ends = np.cumsum(counts)
                distinct = np.zeros((3, len(counts)), np.uint64)
                parity = [b""] * len(counts)
                for i in np.flatnonzero(counts):
                    own = np.unique(hashes[ends[i] - counts[i] : ends[i]])
                    distinct[:, i] = len(own), own.sum(), np.bitwise_xor.reduce(own * flips[0])
                    parity[i] = _parity(own)
                keys = np.zeros((len(counts), 2 * halves), np.uint64)
                some = counts > 0
                if len(hashes):
                    starts = (ends - counts)[some]
                    for k in range(number):
                        least = np.minimum.reduceat((hashes ^ flips[k]) * factors[k], starts)
                        keys[some, k // HALF_KEY_HASHES] = words.mix(keys[some, k // HALF_KEY_HASHES] ^ least)
                lists = [
                    pa.ListArray.from_arrays(np.arange(len(counts) + 1, dtype=np.int32) * halves, side.reshape(-1).view(np.int64))
                    for side in (np.ascontiguousarray(keys[:, :halves]), np.ascontiguousarray(keys[:, halves:]))
                ]
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc"), *(pa.array(x.view(np.int64)) for x in distinct), pa.array(parity, pa.binary()), *lists],
                    names=["doc", "n_shingles", "same_a", "same_b", "parity", "left", "right"],
                )

    return sketch


def _full_sets(size: int):
    def collect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in words.chunks(batch, "text"):
                hashes, counts = _shingles(part.column("text"), size)
                sets = [np.unique(x).tobytes() for x in np.split(hashes, np.cumsum(counts)[:-1])]
                yield pa.RecordBatch.from_arrays([part.column("doc"), pa.array(sets, pa.binary())], names=["doc", "shingles"])

    return collect


def _linked(threshold: float):
    """The pairs (a, b) whose full sets are alike enough."""
    percent = round(threshold * 100)

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            linked = []
            for a, b in zip(batch.column("a_shingles"), batch.column("b_shingles")):
                a, b = (np.frombuffer(x.as_py(), np.uint64) for x in (a, b))
                common = len(np.intersect1d(a, b, assume_unique=True))
                linked.append(100 * common >= percent * (len(a) + len(b) - common))
            yield batch.select(["a", "b"]).filter(pa.array(linked, pa.bool_()))

    return compare


def _possible(threshold: float):
    """The pairs (a, b) of a group's members in different components that their parities do not rule out.

    Sets differ by at least as many shingles as their parities differ by bits.
    """
    percent = round(threshold * 100)

    def pairs(group: pa.Table) -> pa.Table:
        doc, component, number = (group.column(x).to_numpy() for x in ("doc", "component", "n_shingles"))
        parity = np.frombuffer(b"".join(group.column("parity").to_pylist()), np.uint64).reshape(len(doc), -1)
        found = [np.zeros((2, 0), np.int64)]
        for at in range(0, len(doc), 100):
            some = slice(at, at + 100)
            differ = np.bitwise_count(parity[some, None] ^ parity).sum(axis=2, dtype=np.int64)
            possible = (100 + percent) * differ <= (100 - percent) * (number[some, None] + number)
            a, b = np.nonzero(possible & (component[some, None] < component))
            found.append(np.stack([doc[some][a], doc[b]]))
        a, b = np.concatenate(found, axis=1)
        return pa.table({"a": a, "b": b})

    return pairs


def _unsettled(members: DataFrame) -> DataFrame:
    """The rows (bucket, doc, component) of buckets with members in more than one component, with the bucket's size."""
    buckets = (
        members.groupBy("bucket")
        .agg(F.count("*").alias("size"), F.min("component").alias("least"), F.max("component").alias("greatest"))
        .where("least != greatest")
        .select("bucket", "size")
    )
    return members.join(buckets, "bucket")


def _with_centres(members: DataFrame) -> DataFrame:
    """(bucket, centre, doc) for all members of a bucket but its centre."""
    met = members.groupBy("doc").agg(F.sum("size").alias("met"))
    centre = (
        members.join(met, "doc")
        .groupBy("bucket")
        .agg(F.max(F.struct("met", (-F.col("doc")).alias("order"))).alias("first"))
        .select("bucket", (-F.col("first.order")).alias("centre"))
    )
    return members.join(centre, "bucket").where("doc != centre").select("bucket", "centre", "doc")


def _in_blocks(members: DataFrame) -> DataFrame:
    """The members with columns i and j, so that any two of a bucket share a group (bucket, i, j) of bounded size."""
    blocks = F.ceil(F.col("size") / BLOCK)
    own = F.pmod(F.xxhash64("doc"), blocks)
    each = members.withColumn("own", own).withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), blocks - 1)))
    return each.withColumn("i", F.least("own", "other")).withColumn("j", F.greatest("own", "other"))


def components(edges: DataFrame) -> DataFrame:
    """(node, component) of an undirected graph given as (a, b): the smallest node that each one reaches.

    Each round takes the smallest label among the neighbours, then the label of that label, so
    the rounds grow with the logarithm of the longest path.
    """
    both = stored(edges.select("a", "b").union(edges.select("b", "a")).distinct(), "edges")
    last = labels = stored(both.groupBy(F.col("a").alias("node")).agg(F.least(F.min("b"), F.first("a")).alias("component")), "labels")
    while True:
        near = (
            both.join(labels.withColumnRenamed("node", "b"), "b")
            .groupBy(F.col("a").alias("node"))
            .agg(F.min("component").alias("near"))
        )
        step = labels.join(near, "node").select("node", F.col("component").alias("old"), F.least("component", "near").alias("now"))
        jump = labels.select(F.col("node").alias("now"), F.col("component").alias("next"))
        found = stored(
            step.join(jump, "now").select("node", "old", F.least("now", "next").alias("component")),
            "labels",
        )
        settled = found.where("old != component").isEmpty()
        discard(last)
        last, labels = found, found.drop("old")
        if settled:
            discard(both)
            return labels


def near_duplicates(docs: DataFrame, shingle_words: int = 5, threshold: float = 0.8) -> DataFrame:
    """Group documents whose sets of word shingles are alike.

    `docs` needs doc_id and text; other columns are ignored. A-Z count as a-z; words are runs of
    characters other than ASCII white space. A text with fewer words than a shingle is one
    shingle; without words it has none and is linked with nothing. Returns for every row doc_id,
    n_shingles (distinct ones), component_id (the smallest doc_id that links lead to) and kept,
    which is true for the document with that id.

    Rows that share an id are one document of which each text counts; rows without an id count
    as one last document, whose component_id is null unless links lead to another.
    """
    docs = docs.select("doc_id", _id(docs).alias("doc"), docs["text"].cast("string").alias("text"))
    texts = docs.select("doc", "text")
    halves = half_keys(threshold)
    sketches = stored(texts.mapInArrow(_sketches(shingle_words, halves), _SKETCH), "sketches")

    same = ["n_shingles", "same_a", "same_b"]
    distinct = stored(
        sketches.where("n_shingles > 0").groupBy(*same).agg(F.min(F.struct("doc", "parity", "left", "right")).alias("first")), "distinct"
    )
    members = (
        distinct.select(F.col("first.doc").alias("doc"), "first.right", F.posexplode("first.left").alias("i", "a"))
        .select("doc", "i", "a", F.posexplode("right").alias("j", "b"))
        .select(F.xxhash64("i", "a", "j", "b").alias("bucket"), "doc", F.col("doc").alias("component"))
    )

    def links(pairs: DataFrame, purpose: str) -> DataFrame:
        found = pairs = stored(pairs.distinct(), "pairs")
        # Written out, these ids have a known size: while it is small, they go to the texts instead of the texts to them.
        compared = stored(pairs.select(F.col("a").alias("doc")).union(pairs.select("b")).distinct(), "compared")
        sets = stored(texts.join(compared, "doc").mapInArrow(_full_sets(shingle_words), "doc long, shingles binary"), "sets")
        for end in ("a", "b"):
            pairs = pairs.join(sets.select(F.col("doc").alias(end), F.col("shingles").alias(f"{end}_shingles")), end)
        linked = stored(pairs.mapInArrow(_linked(threshold), "a long, b long"), purpose)
        discard(found, compared, sets)
        return linked

    buckets = stored(_unsettled(members), "buckets")
    with_centres = stored(_with_centres(buckets), "centres")
    discard(buckets)
    to_centres = links(with_centres.select(F.col("centre").alias("a"), F.col("doc").alias("b")), "links")
    labels = components(to_centres)

    members = with_centres.join(labels.withColumnRenamed("node", "doc"), "doc", "left").select("bucket", "doc", F.coalesce("component", "doc").alias("component"))
    parities = distinct.select(F.col("first.doc").alias("doc"), "n_shingles", "first.parity")
    among_others = links(
        _in_blocks(_unsettled(members))
        .join(parities, "doc")
        .select("bucket", "i", "j", "doc", "component", "n_shingles", "parity")
        .groupBy("bucket", "i", "j")
        .applyInArrow(_possible(threshold), "a long, b long"),
        "links",
    )
    discard(with_centres)
    if not among_others.isEmpty():
        labels = components(to_centres.union(among_others))

    groups = distinct.select(*same, F.col("first.doc").alias("node")).join(labels, "node", "left")
    groups = groups.select(*same, F.coalesce("component", "node").alias("component"))
    component = F.coalesce("component", "doc")
    return sketches.join(groups, same, "left").select(
        F.nullif("doc", F.lit(_LAST_ID)).alias("doc_id"),
        "n_shingles",
        F.nullif(component, F.lit(_LAST_ID)).alias("component_id"),
        (component == F.col("doc")).alias("kept"),
    )


def keep_first(docs: DataFrame, shingle_words: int = 5, threshold: float = 0.8) -> DataFrame:
    """The rows of `docs` without near duplicates: of each group, that with the smallest id.

    Rows without an id, and rows that share one, are documents of their own; their places in the order come from
    their text. Only rows that are equal in id and text are one.
    """
    rows = docs.select(F.struct(*docs.columns).alias("row"))
    shared = docs.groupBy(F.col("doc_id").alias("id")).agg(F.count("*").alias("rows")).where("rows > 1 or id is null")
    shared = stored(shared.select("id"), "shared-ids")
    same = F.col("row.doc_id").eqNullSafe(F.col("id"))
    others = rows.join(shared, same, "left_semi").select("row", F.xxhash64("row.doc_id", "row.text").alias("key")).dropDuplicates(["key"])
    keyed = rows.join(shared, same, "left_anti").select("row", F.col("row.doc_id").cast("long").alias("key")).union(others)

    found = near_duplicates(keyed.select(F.col("key").alias("doc_id"), "row.text"), shingle_words, threshold)
    kept = stored(found.where("kept").select(F.col("doc_id").alias("key")), "kept")
    return keyed.join(kept, "key", "left_semi").select("row.*")
