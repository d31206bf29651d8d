"""Fast token ids by the vocabularies of the tokenizers library.

The library takes most of a minute for 30 MB of text on one core. Tiktoken merges bytes by the
ranks of the same vocabulary several times faster, and gives the same ids. What tiktoken can't take, such as
a very long run of spaces, goes to the library itself.
"""

from __future__ import annotations

import json
import os
import unicodedata
from functools import lru_cache

import numpy as np
import regex
import tiktoken
from tokenizers import Tokenizer

from pulseframe.llm.bpe_automaton import byte_characters

#: Characters in the pieces of text that a worker remembers; its memory is emptied beyond them.
REMEMBERED_CHARACTERS = 4_000_000
#: Longer pieces seldom come back.
REMEMBERED_LENGTH = 24

#: How a byte-level tokenizer splits text: the pattern is part of its kind, not of its file.
_BYTE_LEVEL = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
#: Stands for the end of a word.
_WORD_END = "\x01"


def read_definition(path: str | None, default: str) -> str:
    """The text of a tokenizer file; without a path, that of `default` in the folder TOKENIZER_DIR."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], default), encoding="utf-8") as file:
        return file.read()


class _Ids:
    def __init__(self, definition: str, pattern: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs a worker on each core
        parts = json.loads(definition)
        self._library = Tokenizer.from_str(definition)
        self._library.no_truncation()
        self._library.no_padding()
        self.special = {t["content"]: t["id"] for t in parts["added_tokens"]}
        byte = {character: i for i, character in enumerate(byte_characters())}
        suffix = parts["model"].get("end_of_word_suffix") or ""
        ranks = {}
        for token, i in parts["model"]["vocab"].items():
            if token not in self.special:
                word = token.removesuffix(suffix) or token
                ranks[bytes(byte[c] for c in word) + _WORD_END.encode() * (word != token)] = i
        self._merges = tiktoken.Encoding("own", pat_str=pattern, mergeable_ranks=ranks, special_tokens=self.special)
        self.vocabulary_size = self._library.get_vocab_size()

    def _by_library(self, text: str) -> np.ndarray:
        return np.array(self._library.encode(text, add_special_tokens=False).ids, np.uint32)


class ByteLevelIds(_Ids):
    """Ids of a vocabulary of bytes, in which white space counts."""

    def __init__(self, definition: str):
        super().__init__(definition, _BYTE_LEVEL)

    def encode(self, text: str) -> np.ndarray:
        try:
            return self._merges.encode_to_numpy(text, allowed_special="all", disallowed_special=())
        except ValueError:  # a run of white space too long for tiktoken's pattern
            return self._by_library(text)


class WordLevelIds(_Ids):
    """Ids of a vocabulary of lower-case words, for which white space only separates.

    Each distinct piece between spaces is encoded once in a batch, together with all others that are new.
    """

    def __init__(self, definition: str):
        super().__init__(definition, rf"[^{_WORD_END}\n]+{_WORD_END}|\n")
        pattern = json.loads(definition)["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"]
        self._words = regex.compile(pattern)
        self._line_end = int(self._merges.encode_single_token("\n"))
        self._known: dict[str, bytes] = {}
        self._size = 0

    def _encode_pieces(self, pieces: list[str]) -> dict[str, bytes]:
        # Special tokens, white space of other kinds, and characters younger than Python's tables are the library's.
        odd = [x for x in pieces if not x.isprintable() or "<|" in x]
        found = {x: self._by_library(x).tobytes() for x in odd}
        plain = [x for x in pieces if x not in found] if odd else pieces
        # A capital sigma is lowered without regard to its place in the word.
        text = unicodedata.normalize("NFC", "\n".join([*plain, ""])).replace("Σ", "σ").lower()
        ids = self._merges.encode_to_numpy(self._words.sub(rf"\g<0>{_WORD_END}", text))
        data, start = ids.tobytes(), 0
        for piece, end in zip(plain, (np.flatnonzero(ids == self._line_end) * 4).tolist(), strict=True):
            found[piece] = data[start:end]
            start = end + 4
        return found

    def encode(self, texts: list[str]) -> list[bytes]:
        """The ids of each text, as little-endian unsigned 32-bit integers."""
        if self._size > REMEMBERED_CHARACTERS:
            self._known, self._size = {}, 0
        known = self._known
        split = [text.replace("\n", " ").split(" ") for text in texts]
        new = self._encode_pieces(list(set().union(*split).difference(known)))
        known.update(new)
        ids = [b"".join(map(known.__getitem__, pieces)) for pieces in split]
        for piece in new:
            if len(piece) > REMEMBERED_LENGTH:
                del known[piece]
            else:
                self._size += len(piece)
        return ids


@lru_cache(maxsize=2)
def byte_level_ids(definition: str) -> ByteLevelIds:
    return ByteLevelIds(definition)


@lru_cache(maxsize=2)
def word_level_ids(definition: str) -> WordLevelIds:
    """Kept by a worker from task to task, with the pieces it remembers."""
    return WordLevelIds(definition)
