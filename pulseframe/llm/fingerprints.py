"""Document fingerprints that tell which paragraphs differ: invertible Bloom lookup tables.

A fingerprint is a table of cells. Every paragraph is hashed to a digest, which is added to three
cells: the count, the sum of digests and the sum of their check values. Two fingerprints of one size
can be subtracted. Paragraphs in both texts vanish, and the others are recovered by peeling: a
cell with a single digest left names it, which clears its other two cells, and so on. If peeling
gets stuck, the tables were too small for the difference, and larger ones are made.

All documents of a batch are handled together in flat arrays.
"""

from __future__ import annotations

import hashlib
import math
from base64 import b64encode
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pulseframe.llm import words

#: A line is cut after every word whose hash is a multiple of this, so that texts without line
#: breaks have paragraphs too, and an edit changes only those around it.
CUT_EVERY = 16
_LAST_ID = (1 << 63) - 1


def paragraphs(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Distinct paragraph digests of each text: the text's number and the digest, in order of both."""
    text = words.split(texts)
    if not len(text.hash):
        return np.zeros(0, np.int64), np.zeros(0, np.uint64)
    lines = np.cumsum(text.data == 10)
    ends = text.hash % np.uint64(CUT_EVERY) == 0
    ends[:-1] |= lines[text.start[1:]] != lines[text.start[:-1]]
    ends[text.first[1:][text.counts > 0] - 1] = True
    end = np.flatnonzero(ends) + 1
    start = np.append(0, end[:-1])
    owner = np.searchsorted(text.first, start, "right") - 1
    digest = words.run_hashes(text.hash, start, end)
    order = np.lexsort((digest, owner))
    owner, digest = owner[order], digest[order]
    new = np.append(True, (owner[1:] != owner[:-1]) | (digest[1:] != digest[:-1]))
    return owner[new], digest[new]


class Tables:
    """One lookup table for each document of a batch, with 3 * width cells each."""

    def __init__(self, widths: np.ndarray):
        self.width = widths.astype(np.int64)
        self.first = np.append(0, np.cumsum(3 * self.width))
        self.count = np.zeros(self.first[-1], np.int64)
        self.digest = np.zeros(self.first[-1], np.uint64)
        self.check = np.zeros(self.first[-1], np.uint64)

    def add(self, owner: np.ndarray, digest: np.ndarray, sign: np.ndarray) -> None:
        """Add digests to the tables of their owners, or take them out where the sign is -1."""
        own, check = sign.astype(np.uint64), words.mix(~digest)
        for third in range(3):
            place = words.mix(digest + np.uint64(third + 1)) % self.width[owner].astype(np.uint64)
            at = self.first[owner] + third * self.width[owner] + place.astype(np.int64)
            np.add.at(self.count, at, sign)
            np.add.at(self.digest, at, digest * own)
            np.add.at(self.check, at, check * own)

    def peel(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Take out all digests that can be recovered: added and removed ones by table, and which tables are empty then."""
        plus, minus = np.zeros((2, len(self.width)), np.int64)
        cell_owner = np.repeat(np.arange(len(self.width)), 3 * self.width)
        while True:
            at = np.flatnonzero(np.abs(self.count) == 1)
            sign = self.count[at]
            digest = self.digest[at] * sign.astype(np.uint64)
            pure = self.check[at] * sign.astype(np.uint64) == words.mix(~digest)
            owner, digest, sign = cell_owner[at][pure], digest[pure], sign[pure]
            if not len(owner):
                left = (self.count != 0) | (self.digest != 0)
                return plus, minus, np.bincount(cell_owner[left], minlength=len(self.width)) == 0
            order = np.lexsort((digest, owner))
            owner, digest, sign = owner[order], digest[order], sign[order]
            new = np.append(True, (owner[1:] != owner[:-1]) | (digest[1:] != digest[:-1]))
            owner, digest, sign = owner[new], digest[new], sign[new]
            plus += np.bincount(owner[sign > 0], minlength=len(plus))
            minus += np.bincount(owner[sign < 0], minlength=len(minus))
            self.add(owner, digest, -sign)

    def texts(self) -> list[str]:
        """Each table as text: the cells' counts, digests and check values."""
        cells = np.zeros(len(self.count), np.dtype([("count", "<i2"), ("digest", "<u8"), ("check", "<u4")]))
        cells["count"], cells["digest"], cells["check"] = self.count, self.digest, self.check >> np.uint64(32)
        return [b64encode(cells[a:b].tobytes()).decode() for a, b in zip(self.first, self.first[1:])]


def _width(numbers: np.ndarray) -> np.ndarray:
    """Cells in a third of a table that recovers so many digests: a power of two, at least 4."""
    return 1 << np.ceil(np.log2(np.maximum(4, 0.5 * numbers + 2))).astype(np.int64)


def fingerprints(found: tuple[np.ndarray, np.ndarray], size: int) -> list[str]:
    owner, digest = found
    tables = Tables(_width(np.bincount(owner, minlength=size)))
    tables.add(owner, digest, np.ones(len(owner), np.int64))
    return tables.texts()


def likeness(a: tuple[np.ndarray, np.ndarray], b: tuple[np.ndarray, np.ndarray], size: int) -> np.ndarray:
    """Share of the paragraphs of two texts that both have, for each pair; 1 if neither has any.

    Tables begin at a quarter of what the texts would need. Those that can't be peeled are made again, twice as large.
    """
    number_a, number_b = (np.bincount(x[0], minlength=size) for x in (a, b))
    width = _width((number_a + number_b) / 4)
    out, open_pairs = np.ones(size), np.arange(size)
    while len(open_pairs):
        place = np.full(size, -1)
        place[open_pairs] = np.arange(len(open_pairs))
        tables = Tables(width[open_pairs])
        for (owner, digest), sign in ((a, 1), (b, -1)):
            chosen = place[owner] >= 0
            tables.add(place[owner[chosen]], digest[chosen], np.full(chosen.sum(), sign))
        plus, minus, empty = tables.peel()
        done = open_pairs[empty]
        every = number_a[done] + minus[empty]
        out[done] = np.where(every > 0, (number_a[done] - plus[empty]) / np.maximum(every, 1), 1.0)
        open_pairs = open_pairs[~empty]
        width[open_pairs] *= 2
    return out


def in_id_order(docs: DataFrame) -> DataFrame:
    """(range, follower, doc_id, text) such that in each range, sorted, every document precedes its next one.

    Documents follow each other by descending id, texts breaking ties, and the first one follows the
    last. Each range of ids ends with a copy of the first document of the next range, marked as
    follower, so that ranges can be worked on apart.
    """
    ids = docs.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(-_LAST_ID)).alias("doc"), "doc_id", "text")
    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    edges = sorted(set(ids.select(F.col("doc").cast("double")).approxQuantile("doc", [i / parts for i in range(1, parts)], 0.1 / parts)))
    ids = ids.withColumn("id", F.col("doc").cast("double"))
    ranged = Bucketizer(splits=[-math.inf, *(edges or [0.0]), math.inf], inputCol="id", outputCol="range").transform(ids).drop("id")
    firsts = sorted(ranged.groupBy("range").agg(F.max("doc")).collect(), reverse=True)
    before = [(firsts[i - 1][0], doc) for i, (_, doc) in enumerate(firsts)]
    follows = docs.sparkSession.createDataFrame(before, "own double, doc long")
    followers = (
        ids.join(F.broadcast(follows), "doc").groupBy("own").agg(F.max(F.struct("doc", F.coalesce("text", F.lit("")).alias("text"))).alias("first"))
    )
    return ranged.select("range", F.lit(False).alias("follower"), "doc", "doc_id", "text").union(
        followers.select("own", F.lit(True), "first.doc", F.lit(None), "first.text")
    )


def _compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Fingerprints of sorted rows; the last row of a batch waits for its next document."""
    waiting = None
    for batch in batches:
        batch = batch.select(["follower", "doc_id", "text"])
        rows = pa.concat_batches([waiting, batch]) if waiting else batch
        waiting = rows.slice(rows.num_rows - 1)
        done = 0
        for part in words.chunks(rows.slice(0, rows.num_rows - 1), "text"):
            texts = [text or "" for text in rows.column("text").slice(done, part.num_rows + 1).to_pylist()]
            done += part.num_rows
            compared = _fingerprint(part, texts)
            yield compared.filter(pc.invert(part.column("follower")))


def _fingerprint(rows: pa.RecordBatch, texts: list[str]) -> pa.RecordBatch:
    """`texts` are those of the rows and of the document after the last one."""
    size = rows.num_rows
    edited = [text[: len(text) - len(text) // 2] + after[: len(text) // 2] for text, after in zip(texts, texts[1:])]
    owner, digest = paragraphs(pa.array(texts, pa.string()))
    own = owner < size
    now, then = (owner[own], digest[own]), (owner[owner > 0] - 1, digest[owner > 0])
    changed = paragraphs(pa.array(edited, pa.string()))
    return pa.RecordBatch.from_arrays(
        [
            rows.column("doc_id"),
            pa.array([len(text) for text in texts[:size]], pa.int64()),
            pa.array([hashlib.sha256(text.encode()).hexdigest() for text in edited]),
            pa.array(fingerprints(now, size)),
            pa.array(fingerprints(changed, size)),
            pa.array(likeness(now, changed, size)),
            pa.array(likeness(now, then, size)),
        ],
        names=["doc_id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint", "near_edited", "near_next"],
    )


def compare_with_next(docs: DataFrame) -> DataFrame:
    """Fingerprint every document and an edited version of it, and compare them.

    `docs` needs doc_id and text; other columns are ignored. In the edited version the last half of
    the characters is replaced by the first as many of the next document, by descending doc_id; the
    first document follows the last. Returns for every row doc_id, n_chars, edited_sha256, both
    fingerprints, and the likeness (0 to 1) of the document's fingerprint to that of its edited
    version and to that of the next document.

    Equal texts have equal fingerprints. A null text is an empty one, which has no paragraphs. Rows
    that share an id follow each other by text; rows without one come last.
    """
    rows = in_id_order(docs.select("doc_id", F.col("text").cast("string").alias("text")))
    kind = docs.schema["doc_id"].dataType.simpleString()
    return (
        rows.repartition("range")
        .sortWithinPartitions("range", "follower", F.desc("doc"), F.desc_nulls_last("text"))
        .mapInArrow(
            _compare,
            f"doc_id {kind}, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, "
            "near_edited double, near_next double",
        )
    )
