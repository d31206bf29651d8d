"""Removal of long word sequences that occurred earlier in the corpus.

Every run of `window` words is an edge of a De Bruijn graph whose nodes are the runs one word
shorter. The graph is never held edge by edge. Consecutive windows that share their smallest
short word sequence (their minimizer) form one piece of a path, and equal windows always share
it, so pieces are all that has to be compared:

1. A piece whose minimizer occurs once in the corpus repeats nothing and is dropped.
2. Where all pieces of a minimizer are equal, the path does not branch there: all occurrences
   but the first are repeated as a whole.
3. Where pieces differ, the path branches. Equal pieces are still compacted into one; only the
   first occurrence of each different piece is taken apart into windows, which are compared.
4. The repeated spans go back to their documents by source coordinates, where their words are
   hashed once more before anything is removed.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pulseframe.llm import words
from pulseframe.llm.storage import stored

#: Words of a minimizer. Longer ones repeat less by chance, shorter ones make longer pieces.
MINIMIZER_WORDS = 5
_LAST_ID = (1 << 63) - 1

_PIECES = "key long, piece long, doc long, start int, n int"
_WINDOWS = "hash long, doc long, start int"
_CUT = "n_words long, n_removed long, kept string"


def _id(docs: DataFrame) -> Column:
    """Rows without an id count as the last document."""
    return F.coalesce(docs["doc_id"].cast("long"), F.lit(_LAST_ID))


def _smallest(values: np.ndarray, width: int) -> np.ndarray:
    """Where the first smallest of values[i : i + width] stands, for each i with so many values."""

    def first(a: np.ndarray, b: np.ndarray) -> np.ndarray:
        return np.where(values[a] <= values[b], a, b)

    place, span = np.arange(len(values)), 1
    while 2 * span <= width:
        place = first(place[:-span], place[span:])
        span *= 2
    return first(place[: len(values) - width + 1], place[width - span :])


def _find_pieces(window: int):
    size = min(MINIMIZER_WORDS, window)

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in words.chunks(batch, "text"):
                text = words.split(part.column("text"))
                last = np.repeat(text.first[1:], text.counts)
                place = np.arange(len(text.hash))
                at = place[place + window <= last]
                if not len(at):
                    continue
                # Each window's minimizer by its place: windows that share one place all differ.
                short = np.full(len(text.hash), np.iinfo(np.uint64).max, np.uint64)
                starts, hashes = text.windows(size)
                short[starts] = hashes
                place = _smallest(short, window - size + 1)[at]
                begin = np.flatnonzero(np.append(True, place[1:] != place[:-1]))
                end = np.append(begin[1:], len(at))
                start = at[begin]
                owner = np.searchsorted(text.first, start, "right") - 1
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(short[place[begin]].view(np.int64)),
                        pa.array(words.run_hashes(text.hash, start, at[end - 1] + window).view(np.int64)),
                        part.column("doc").take(pa.array(owner)),
                        pa.array((start - text.first[owner]).astype(np.int32)),
                        pa.array((end - begin).astype(np.int32)),
                    ],
                    names=["key", "piece", "doc", "start", "n"],
                )

    return find


def _flat(spans: pa.Array, first: np.ndarray) -> tuple[np.ndarray, dict[str, np.ndarray]]:
    """Spans of a list column: the text each belongs to, and its fields; start counts from the first text."""
    owner = pa.compute.list_parent_indices(spans).to_numpy()
    flat = pa.compute.list_flatten(spans)
    fields = {f.name: flat.field(f.name).to_numpy(zero_copy_only=False).astype(np.int64) for f in flat.type}
    fields["start"] = fields["start"] + first[owner]
    return owner, fields


def _split_pieces(window: int):
    def take_apart(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in words.chunks(batch, "text"):
                text = words.split(part.column("text"))
                owner, span = _flat(part.column("spans"), text.first)
                at = np.repeat(span["start"] - np.cumsum(span["n"]) + span["n"], span["n"]) + np.arange(span["n"].sum())
                owner = np.repeat(owner, span["n"])
                inside = at + window <= text.first[owner + 1]
                at, owner = at[inside], owner[inside]
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(words.run_hashes(text.hash, at, at + window).view(np.int64)),
                        part.column("doc").take(pa.array(owner)),
                        pa.array((at - text.first[owner]).astype(np.int32)),
                    ],
                    names=["hash", "doc", "start"],
                )

    return take_apart


def _cut(window: int, joined: bool = True):
    """Remove the spans; without `joined`, a text that loses nothing keeps its white space."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in words.chunks(batch, "text"):
                text = words.split(part.column("text"))
                owner, span = _flat(part.column("spans"), text.first)
                end = span["start"] + span["n"] + window - 1
                inside = end <= text.first[owner + 1]
                start, end, expected = span["start"][inside], end[inside], span["hash"][inside]
                same = words.run_hashes(text.hash, start, end).view(np.int64) == expected
                change = np.zeros(len(text.hash) + 1, np.int64)
                np.add.at(change, start[same], 1)
                np.add.at(change, end[same], -1)
                keep = np.cumsum(change[:-1]) == 0
                kept_before = np.append(0, np.cumsum(keep))
                kept = np.diff(kept_before[text.first])
                texts = []
                for i, value in enumerate(part.column("text").to_pylist()):
                    if not joined and kept[i] == text.counts[i]:
                        texts.append(value)
                        continue
                    found = (value or "").encode().split()
                    if kept[i] < len(found):
                        found = compress(found, keep[text.first[i] : text.first[i + 1]].tolist())
                    texts.append(b" ".join(found))
                rest = [part.column(i) for i in range(part.num_columns) if part.schema.names[i] not in ("text", "spans")]
                names = [n for n in part.schema.names if n not in ("text", "spans")]
                yield pa.RecordBatch.from_arrays(
                    [*rest, pa.array(text.counts), pa.array(text.counts - kept), pa.array(texts, pa.string())],
                    names=[*names, "n_words", "n_removed", "kept"],
                )

    return cut


def repeated_spans(docs: DataFrame, window: int) -> DataFrame:
    """(doc, spans): runs of `n` windows from the word `start` whose words also start earlier.

    A window is earlier if its document has a smaller id, or the same and an earlier start.
    `hash` is that of all words that the span covers.
    """
    docs = docs.select(_id(docs).alias("doc"), docs["text"].cast("string").alias("text"))
    pieces = stored(docs.mapInArrow(_find_pieces(window), _PIECES), "pieces")
    keys = (
        pieces.groupBy("key")
        .agg(F.count("*").alias("times"), (F.min("piece") < F.max("piece")).alias("branches"))
        .where("times > 1")
        .drop("times")
    )
    paths = stored(pieces.join(keys, "key").drop("key"), "paths")
    compacted = stored(
        paths.groupBy("piece").agg(
            F.min(F.struct("doc", "start")).alias("first"),
            F.max("n").alias("n"),
            F.max("branches").alias("branches"),
            F.count("*").alias("times"),
        ),
        "compacted",
    )
    later = (
        paths.join(compacted.where("times > 1").select("piece", "first"), "piece")
        .where(F.struct("doc", "start") > F.col("first"))
        .select("doc", F.struct("start", "n", F.col("piece").alias("hash")).alias("span"))
    )

    opened = (
        compacted.where("branches")
        .groupBy(F.col("first.doc").alias("doc"))
        .agg(F.collect_list(F.struct("first.start", "n")).alias("spans"))
    )
    windows = stored(docs.join(opened, "doc").mapInArrow(_split_pieces(window), _WINDOWS), "windows")
    earliest = (
        windows.groupBy("hash")
        .agg(F.min(F.struct("doc", "start")).alias("first"), F.count("*").alias("times"))
        .where("times > 1")
    )
    again = (
        windows.join(earliest, "hash")
        .where(F.struct("doc", "start") > F.col("first"))
        .select("doc", F.struct("start", F.lit(1).alias("n"), "hash").alias("span"))
    )
    return stored(later.union(again).groupBy("doc").agg(F.collect_list("span").alias("spans")), "spans")


def remove_repeated_spans(docs: DataFrame, window: int = 20) -> DataFrame:
    """Remove each word covered by a run of `window` words that also starts earlier in the corpus.

    `docs` needs doc_id and text; other columns are ignored. Words are runs of characters other
    than ASCII white space, compared as they are. Returns for every row doc_id, n_words,
    n_removed and kept, the remaining words joined by one space.

    The first of several equal windows stays: that of the smallest doc_id, then of the earliest
    start. Windows are judged on the input. A null text has no words; a text shorter than a
    window loses nothing; repeated rows with one id stand at the same place, so neither removes
    the other; rows without an id come last.
    """
    spans = repeated_spans(docs, window)
    rows = docs.select("doc_id", _id(docs).alias("doc"), docs["text"].cast("string").alias("text"))
    schema = f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, {_CUT}"
    return rows.join(spans, "doc", "left").drop("doc").mapInArrow(_cut(window), schema)


def cut_repeated_spans(docs: DataFrame, window: int = 20) -> DataFrame:
    """The rows of `docs` without the words that `remove_repeated_spans` removes.

    A text that loses nothing stays as it is, and no row is left out; n_chars follows the text
    where there is such a column.
    """
    spans = repeated_spans(docs, window)
    others = F.struct(_id(docs).alias("_doc"), *(docs[c] for c in docs.columns if c != "text"))
    rows = docs.select(_id(docs).alias("doc"), others.alias("others"), docs["text"].cast("string").alias("text"))
    schema = f"others {rows.schema['others'].dataType.simpleString()}, {_CUT}"
    cut = rows.join(spans, "doc", "left").drop("doc").mapInArrow(_cut(window, joined=False), schema)
    columns = {c: F.col(f"others.{c}") for c in docs.columns if c != "text"} | {"text": F.col("kept")}
    if "n_chars" in columns:
        columns["n_chars"] = F.length("kept").cast(docs.schema["n_chars"].dataType)
    return cut.select(*(columns[c].alias(c) for c in docs.columns))
