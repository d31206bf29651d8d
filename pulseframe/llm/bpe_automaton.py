"""Byte-pair encoding by a tokenization automaton compiled from the merges.

The automaton reads tokens and accepts exactly the sequences that byte-pair encoding makes. It
starts with one state that every character leads back to, and takes in the merges one by one.
The merge of u and v adds a gadget: from now on u leads to a copy of its state in which v is no
longer allowed, and the new token uv leads where v led before. After all merges, a token always
leads to the same state, so states are named by their last token; what a state forbids is kept
as a table of the removed transitions, which copies share with their originals.

Only one accepted path spells a given word, and one each of its beginnings. It is found from left
to right, longest transitions first; a place from which no path leads on is left for good.
"""

from __future__ import annotations

import json
import os
import unicodedata
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame

from pulseframe.llm.words import chunks

TOKENIZER_FILE = "word_bpe_49k.json"
#: Transitions that a worker remembers, and characters of the words and pieces whose ids it does; full memories are emptied.
REMEMBERED_TRANSITIONS = 500_000
REMEMBERED_CHARACTERS = 3_000_000
_NEVER = 1 << 60


def byte_characters() -> list[str]:
    """The printable character that stands for each byte in vocabulary files."""
    plain = [*range(ord("!"), ord("~") + 1), *range(ord("¡"), ord("¬") + 1), *range(ord("®"), ord("ÿ") + 1)]
    others = iter(range(256, 512))
    return [chr(b) if b in plain else chr(next(others)) for b in range(256)]


class TokenAutomaton:
    """States, removed transitions and labels for one list of merges."""

    def __init__(self, vocabulary: dict[str, int], merges: list[tuple[str, str]], word_end: str = ""):
        self.labels = {i: t for t, i in vocabulary.items()}
        self.word_end = word_end
        #: By state, the tokens whose transitions were removed, and when.
        self.removed: dict[str, dict[str, int]] = {}
        self._made: dict[str, int] = {}
        self._first: dict[str, str] = {}
        self._last: dict[str, str] = {}
        unused = set()
        for time, (u, v) in enumerate(merges):
            # Where v can't follow u any more, or never comes about, the merge finds nothing.
            if u in unused or v in unused or not self._follows(u, v):
                unused.add(u + v)
                continue
            self.removed.setdefault(u, {})[v] = time
            if (w := u + v) not in self._made:
                self._made[w], self._first[w], self._last[w] = time, u, v
        self.ids = {token: i for token, i in vocabulary.items() if token not in unused or token in self._made}
        self._allowed: dict[tuple[str, str], bool] = {}
        #: The longest token for each beginning of three characters.
        self._reach: dict[str, int] = {}
        for token in vocabulary:
            token = token.removesuffix(word_end)
            self._reach[token[:3]] = max(len(token), self._reach.get(token[:3], 0))

    def _origins(self, token: str, parts: dict[str, str]) -> list[tuple[str, int]]:
        """The token and the parts whose transitions it took over, each with the time when it did."""
        found = [(token, _NEVER)]
        while token in parts:
            time, token = self._made[token], parts[token]
            found.append((token, time))
        return found

    def allows(self, state: str, token: str) -> bool:
        """Whether the state after one token has a transition for the next."""
        pair = (state, token)
        if (known := self._allowed.get(pair)) is not None:
            return known
        if len(self._allowed) >= REMEMBERED_TRANSITIONS:
            self._allowed.clear()
        allowed = self._allowed[pair] = self._follows(state, token)
        return allowed

    def _follows(self, state: str, token: str) -> bool:
        heads = self._origins(token, self._first)
        for origin, taken in self._origins(state, self._last):
            if removed := self.removed.get(origin):
                for head, made in heads:
                    if head in removed and removed[head] < taken and removed[head] <= made:
                        return False
        return True

    def encode(self, word: str) -> list[int]:
        """Ids of one word, given in byte characters."""
        ids, allows, size, reach = self.ids, self.allows, len(word), self._reach
        path: list[str] = []
        starts, start, end = [0], 0, min(size, reach.get(word[:3], 2))
        dead = set()
        while start < size:
            while end > start:
                token = word[start:end] if end < size else word[start:] + self.word_end
                if token in ids and end not in dead and (not path or allows(path[-1], token)):
                    break
                end -= 1
            if end > start:
                path.append(token)
                starts.append(end)
                start, end = end, min(size, end + reach.get(word[end : end + 3], 2))
            elif path:
                dead.add(start)
                path.pop()
                end = starts.pop() - 1
                start = starts[-1]
            else:
                raise ValueError(f"no path of the automaton spells {word!r}")
        return [ids[token] for token in path]


class WordTokenizer(dict):
    """Ids of white-space delimited pieces of text as little-endian 32-bit integers, worked out once each."""

    def __init__(self, definition: str):
        super().__init__()
        parts = json.loads(definition)
        model = parts["model"]
        merges = [tuple(m) if isinstance(m, list) else tuple(m.split(" ")) for m in model["merges"]]
        self.automaton = TokenAutomaton(model["vocab"], merges, model["end_of_word_suffix"] or "")
        self.special = {t["content"]: t["id"] for t in parts["added_tokens"]}
        self._special = regex.compile("|".join(map(regex.escape, self.special)) or r"(?!)")
        pattern = parts["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"]
        self._words = regex.compile(pattern.replace(r"^\s", r"^\p{White_Space}"))
        self._bytes = dict(enumerate(byte_characters()))
        self._encoded: dict[str, bytes] = {}
        self._size = 0
        labels = self.automaton.labels | {i: t for t, i in self.special.items()}
        self.labels = [labels.get(i, "") for i in range(max(labels) + 1)]

    def __missing__(self, piece: str) -> bytes:
        # A capital sigma is lowered without regard to its place in the word.
        text = unicodedata.normalize("NFC", piece).replace("Σ", "σ").lower()
        ids = b""
        for word in self._words.findall(text):
            if (own := self._encoded.get(word)) is None:
                self._size += len(word)
                characters = word if word.isascii() and word.isprintable() else "".join([self._bytes[b] for b in word.encode()])
                own = self._encoded[word] = np.array(self.automaton.encode(characters), "<u4").tobytes()
            ids += own
        self._size += len(piece)
        if self._size > REMEMBERED_CHARACTERS:
            self.clear()
            self._encoded.clear()
            self._size = 0
        self[piece] = ids
        return ids

    def _encode_plain(self, text: str) -> bytes:
        return b"".join(map(self.__getitem__, text.replace("\n", " ").split(" ")))

    def encode(self, text: str) -> bytes:
        parts, at = [], 0
        for found in self._special.finditer(text) if "<|" in text else ():
            parts += [self._encode_plain(text[at : found.start()]), np.array([self.special[found[0]]], "<u4").tobytes()]
            at = found.end()
        return b"".join([*parts, self._encode_plain(text[at:])])

    def decode(self, ids: bytes) -> str:
        return " ".join(map(self.labels.__getitem__, np.frombuffer(ids, "<u4").tolist()))


@lru_cache(maxsize=2)
def tokenizer(definition: str) -> WordTokenizer:
    """Kept by a worker from task to task, with what it has encoded."""
    return WordTokenizer(definition)


def _definition(path: str | None) -> str:
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE), encoding="utf-8") as file:
        return file.read()


def encode(docs: DataFrame, tokenizer_file: str | None = None) -> DataFrame:
    """(doc_id, ids): the token ids of each text, as little-endian unsigned 32-bit integers.

    `docs` needs doc_id and text; other columns are ignored. `tokenizer_file` is a JSON file of a
    word-level byte-pair vocabulary, by default the one in the folder TOKENIZER_DIR; it is read
    where the job is started and sent to the tasks. Special tokens written out in a text get
    their own ids, and none are added. A null text has no tokens. Every row gives one row.
    """
    definition = _definition(tokenizer_file)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = tokenizer(definition)
        for batch in batches:
            for part in chunks(batch, "text"):
                ids = [own.encode(text or "") for text in part.column("text").to_pylist()]
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(ids, pa.binary())], names=["doc_id", "ids"])

    rows = docs.select("doc_id", docs["text"].cast("string").alias("text"))
    return rows.mapInArrow(run, f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, ids binary")


def decode(encoded: DataFrame, tokenizer_file: str | None = None) -> DataFrame:
    """(doc_id, ids, text): the labels of the ids of `encode`, special tokens included, joined by spaces.

    The vocabulary drops case and white space, so this is the readable form of the tokens and
    not the original text.
    """
    definition = _definition(tokenizer_file)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = tokenizer(definition)
        for batch in batches:
            for part in chunks(batch, "ids"):
                texts = [own.decode(ids or b"") for ids in part.column("ids").to_pylist()]
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(texts, pa.string())], names=["doc_id", "ids", "text"])

    rows = encoded.select("doc_id", "ids")
    return rows.mapInArrow(run, f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, ids binary, text string")
