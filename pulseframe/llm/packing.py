"""Packing of token sequences of any length into as few sequences of a fixed length as possible.

Best-fit decreasing takes the longest piece first and puts each one where it leaves the least room.
Pieces of equal length are alike, so the packing of a whole corpus follows from the number of
pieces of each length: 4,096 numbers at most, however large the corpus is. A segment tree over the room
that is left finds the tightest open sequences in logarithmic time. Runs of equal pieces go into
runs of equally filled sequences at once, which gives the same sequences as one piece at a time.

The plan says which ranks among the pieces of a length go where. Tasks number the pieces they hold, and
only counts for each task and length are summed up, so no length's pieces come together anywhere.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from pulseframe.llm.storage import stored
from pulseframe.llm.token_ids import read_definition, word_level_ids
from pulseframe.llm.words import chunks

TOKENIZER_FILE = "word_bpe_49k.json"
SEQUENCE_TOKENS = 4096


class TightestRoom:
    """A segment tree over amounts of room: which have open sequences, and which is the least that is enough."""

    def __init__(self, most: int):
        self.leaves = 1 << most.bit_length()
        self.open = np.zeros(2 * self.leaves, np.int64)  # runs of sequences under each node

    def add(self, room: int, runs: int) -> None:
        at = room + self.leaves
        while at:
            self.open[at] += runs
            at >>= 1

    def at_least(self, room: int) -> int | None:
        """The least amount of room from `room` on that any open sequence has."""
        at = room + self.leaves
        while not self.open[at]:
            # Go on to the next subtree on the right; past the last one there is none.
            while at & 1:
                at >>= 1
            if not at:
                return None
            at += 1
        while at < self.leaves:
            at = 2 * at if self.open[2 * at] else 2 * at + 1
        return at - self.leaves


def plan(counts: dict[int, int], room: int) -> np.ndarray:
    """Where the pieces of each length go: rows (length, rank, each, sequence, offset), in order of length and rank.

    From `rank` on, pieces go into sequences from `sequence` on, `each` of them side by side in one
    sequence from `offset` on. There are at most a few rows for each length and different filling.
    """
    tree = TightestRoom(room)
    open_runs: dict[int, list[tuple[int, int]]] = {}  # by room: (first sequence, number)
    rows, sequences = [], 0

    def keep(left: int, first: int, number: int) -> None:
        if left and number:
            open_runs.setdefault(left, []).append((first, number))
            tree.add(left, 1)

    for length in sorted(counts, reverse=True):
        rank, count = 0, counts[length]
        while rank < count:
            if (left := tree.at_least(length)) is None:
                left, first, number = room, sequences, -(-(count - rank) // (room // length))
                sequences += number
            else:
                first, number = open_runs[left].pop()
                tree.add(left, -1)
            # The tightest sequence stays the tightest until no further piece fits.
            each = left // length
            full = min(number, (count - rank) // each)
            if full:
                rows.append((length, rank, each, first, room - left))
                rank += full * each
                keep(left - each * length, first, full)
            if full < number:
                if last := count - rank:
                    rows.append((length, rank, last, first + full, room - left))
                    rank = count
                    keep(left - last * length, first + full, 1)
                    full += 1
                keep(left, first + full, number - full)
    return np.array(sorted(rows), np.int64).reshape(-1, 5)


def token_pieces(docs: DataFrame, tokenizer_file: str | None = None, end_id: int = 1, room: int = SEQUENCE_TOKENS) -> DataFrame:
    """(doc_id, piece, start, length, ids): the token ids of each text and `end_id`, cut where they exceed `room`.

    `docs` needs doc_id and text; other columns are ignored. Pieces are numbered from 0; `start`
    counts the document's ids before one, and `ids` are little-endian unsigned 32-bit integers. A null or empty
    text is a piece of one id. Every row gives its own pieces, also where rows share an id.
    """
    definition = read_definition(tokenizer_file, TOKENIZER_FILE)
    end = np.array([end_id], "<u4").tobytes()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = word_level_ids(definition)
        for batch in batches:
            for part in chunks(batch, "text"):
                rows = [
                    (i, at // room, at, min(room, len(ids) // 4 + 1 - at), (ids + end)[4 * at : 4 * (at + room)])
                    for i, ids in enumerate(own.encode([text or "" for text in part.column("text").to_pylist()]))
                    for at in range(0, len(ids) // 4 + 1, room)
                ]
                owner, piece, start, length, ids = zip(*rows)
                columns = [pa.array(piece, pa.int32()), pa.array(start, pa.int64()), pa.array(length, pa.int64()), pa.array(ids, pa.binary())]
                yield pa.RecordBatch.from_arrays([part.column("doc_id").take(pa.array(owner)), *columns], names=["doc_id", "piece", "start", "length", "ids"])

    rows = docs.select("doc_id", docs["text"].cast("string").alias("text"))
    return rows.mapInArrow(cut, f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, piece int, start long, length long, ids binary")


def _numbered(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Adds each row's number among the task's rows of the same length."""
    seen = np.zeros(1, np.int64)
    for batch in batches:
        length = batch.column("piece").field("length").to_numpy(zero_copy_only=False)
        if not len(length):
            continue
        seen = np.append(seen, np.zeros(max(0, int(length.max()) + 1 - len(seen)), np.int64))
        order = np.argsort(length, kind="stable")
        first = np.searchsorted(length[order], length[order])
        number = np.empty(len(length), np.int64)
        number[order] = np.arange(len(length)) - first + seen[length[order]]
        seen += np.bincount(length, minlength=len(seen))
        yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(number)], names=[*batch.schema.names, "number"])


def _placed(places: np.ndarray):
    """Adds sequence_id and offset to rows that have their rank among all pieces of their length."""
    keys = (places[:, 0] << 44) + places[:, 1]

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            length = batch.column("piece").field("length").to_numpy(zero_copy_only=False)
            rank = batch.column("rank").to_numpy(zero_copy_only=False)
            _, first, each, sequence, offset = places[np.searchsorted(keys, (length << 44) + rank, side="right") - 1].T
            turn = rank - first
            columns = [pa.array(sequence + turn // each), pa.array(offset + turn % each * length)]
            yield pa.RecordBatch.from_arrays([batch.column("piece"), *columns], names=["piece", "sequence_id", "offset"])

    return place


def pack(pieces: DataFrame, room: int = SEQUENCE_TOKENS) -> DataFrame:
    """The rows of `pieces` with sequence_id and offset: their places in as few sequences of `room` tokens as found.

    `pieces` needs `length`, from 1 to `room`; all other columns are carried along, but earlier places are replaced. The pieces of a sequence lie side by
    side from offset 0 on. Sequences are numbered from 0. Every row has its own place, also among equal rows.
    """
    rows = pieces.drop("sequence_id", "offset")
    rows = rows.select(F.struct(*rows.columns).alias("piece"))
    kind = rows.schema["piece"].dataType.simpleString()
    numbered = stored(rows.mapInArrow(_numbered, f"piece {kind}, number long").withColumn("part", F.spark_partition_id()), "pieces")

    counts = stored(numbered.groupBy(F.col("piece.length").alias("length"), "part").agg(F.count("*").alias("pieces")), "lengths")
    places = plan(dict(counts.groupBy("length").agg(F.sum("pieces")).collect()), room)
    before = F.sum("pieces").over(Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1))
    firsts = counts.select(F.col("length").alias("own"), F.col("part").alias("at"), F.coalesce(before, F.lit(0)).alias("first"))
    ranked = numbered.join(firsts, (F.col("piece.length") == F.col("own")) & (F.col("part") == F.col("at")))
    placed = ranked.select("piece", (F.col("first") + F.col("number")).alias("rank")).mapInArrow(
        _placed(places), f"piece {kind}, sequence_id long, offset long"
    )
    return placed.select("piece.*", "sequence_id", "offset")


def packed_sequences(placed: DataFrame) -> DataFrame:
    """(sequence_id, ids) of pieces that `pack` has placed with their ids: each sequence's tokens in order."""
    return placed.groupBy("sequence_id").agg(F.expr("listagg(ids) WITHIN GROUP (ORDER BY offset)").alias("ids"))
