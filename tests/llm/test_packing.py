"""Packing against placing pieces one by one, token ids against the tokenizers library."""

from __future__ import annotations

import os
import random
import zlib

import numpy as np
import pytest
from llm_rows import COLUMNS, rows
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from pulseframe.llm import packing, token_ids


def one_by_one(lengths, room):
    """Number of sequences that best-fit decreasing fills, a piece at a time."""
    left = []
    for length in sorted(lengths, reverse=True):
        fits = [i for i, x in enumerate(left) if x >= length]
        if fits:
            left[min(fits, key=left.__getitem__)] -= length
        else:
            left.append(room - length)
    return len(left)


def check(placed, room):
    sequences = {}
    for row in placed:
        sequences.setdefault(row.sequence_id, []).append((row.offset, row.length))
    for parts in sequences.values():
        at = 0
        for offset, length in sorted(parts):
            assert offset == at
            at += length
        assert at <= room
    return len(sequences)


@pytest.mark.parametrize("seed", range(4))
def test_as_few_sequences_as_one_by_one(spark, seed):
    draw = random.Random(seed)
    room = draw.choice([10, 64, 100])
    lengths = [draw.choice([draw.randint(1, room), draw.randint(1, 5), room // 3, room]) for _ in range(900)]
    pieces = spark.createDataFrame([(x, i % 7, "own") for i, x in enumerate(lengths)], "length long, rank int, offset string").repartition(6)
    placed = packing.pack(pieces, room)
    assert placed.columns == ["length", "rank", "sequence_id", "offset"]
    found = placed.collect()
    assert sorted(row.length for row in found) == sorted(lengths)
    assert check(found, room) == one_by_one(lengths, room)


def test_documents_come_back_from_their_sequences(spark, docs, texts):
    room = 100
    placed = packing.pack(packing.token_pieces(docs, room=room), room)
    sequences = {row.sequence_id: row.ids for row in packing.packed_sequences(placed).collect()}
    found = placed.collect()
    check(found, room)
    for row in found:
        assert sequences[row.sequence_id][4 * row.offset : 4 * (row.offset + row.length)] == row.ids
    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], packing.TOKENIZER_FILE))
    for i, text in enumerate(texts):
        if i == 3 or i == 7:  # ids that come twice
            continue
        own = sorted((row for row in found if row.doc_id == i), key=lambda row: row.piece)
        assert [row.start for row in own] == [room * row.piece for row in own]
        ids = np.frombuffer(b"".join(row.ids for row in own), "<u4").tolist()
        assert ids == library.encode(text or "", add_special_tokens=False).ids + [1]
    assert sum(row.piece == 0 for row in found) == docs.count()


def test_nothing_to_pack(spark, none):
    assert packing.pack(packing.token_pieces(none)).collect() == []


ODD_TEXTS = [
    "a  b", "x \n y", " lead", "trail ", "tab\tx y", "a<|endoftext|>b <|endoftext|> c", "nul\0x y \x01", "", "\n\n", "　x\xa0y",
    "Σας ΟΔΟΣ é ́x", "don't  'll WE'LL I'M", "1234 56٣", "İ ß ŉ a\x1cb a\x85b",
    "<|endoftext|>" * 2000, " " * 200_000 + "x", "x" * 100_000, "\U0001f600 你好 \U00018d80", "Ɤ՘",
]


def test_ids_equal_the_library(texts):
    folder = os.environ["TOKENIZER_DIR"]
    draw = random.Random(4)
    mixed = ["".join(chr(draw.choice([draw.randint(1, 0x2FF), draw.randint(0x300, 0xD7FF), 32, 10])) for _ in range(40)) for _ in range(300)]
    every = ODD_TEXTS + mixed + [text or "" for text in texts]
    words = Tokenizer.from_file(os.path.join(folder, "word_bpe_49k.json"))
    own = token_ids.word_level_ids(token_ids.read_definition(None, "word_bpe_49k.json"))
    for text, ids in zip(every * 2, own.encode(every) + own.encode(every), strict=True):
        assert np.frombuffer(ids, "<u4").tolist() == words.encode(text, add_special_tokens=False).ids
    library = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    own = token_ids.byte_level_ids(token_ids.read_definition(None, "byte_bpe_50k.json"))
    for text in every:
        assert own.encode(text).tolist() == library.encode(text, add_special_tokens=False).ids


def test_checksums_follow_the_ids(plain):
    row = packing.token_pieces(plain).withColumn("crc", F.crc32("ids")).first()
    assert row.crc == zlib.crc32(row.ids)
