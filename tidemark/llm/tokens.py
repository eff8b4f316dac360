"""Token ids of whole texts, word by word, with the ``tokenizers`` library's BPE models.

A BPE model works on one word piece at a time, so a word has the same ids wherever it stands. An
encoder remembers the ids of the words it has met (a bounded memory, emptied when full) and asks the
model only about new ones. For the two file kinds in use, ``tiktoken`` applies the file's merges to new
words, as a call for one word costs a fraction of ``Tokenizer.encode``. The results equal
``Tokenizer.encode(text, add_special_tokens=False)``: a special token's name within a text is that token. Texts
with such a name are rare and go to the tokenizer as a whole.
"""

from __future__ import annotations

import json
import os
import re
from array import array
from functools import lru_cache

import numpy as np
import regex
import tiktoken
from tokenizers import Tokenizer

MEMORY = 600_000  # words remembered by each Python worker, about 100 MB
SPACE = "\t-\r \x85\xa0  -     　"


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """Path of a tokenizer file; the folder is ``TOKENIZER_DIR`` unless given."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


class _Words(dict):
    """Word to its ids as little-endian 32-bit integers; ``encode`` is asked about new words."""

    def __init__(self, encode):
        super().__init__()
        self.encode = encode

    def __missing__(self, word: str) -> bytes:
        ids = self.encode(word)
        if len(word) <= 64:
            if len(self) >= MEMORY:
                self.clear()
            self[word] = ids
        return ids


class PlainEncoder:
    """Any tokenizer file, text by text."""

    def __init__(self, path: str):
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        added = self.tokenizer.get_added_tokens_decoder().values()
        any_case = re.IGNORECASE if any(token.normalized for token in added) else re.NOFLAG
        self.names = re.compile("|".join(re.escape(token.content) for token in added), any_case) if added else None

    def _plain(self, text: str) -> bytes:
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()

    def encode(self, text: str) -> bytes:
        """The text's ids as little-endian 32-bit integers."""
        return self._plain(text) if self.names and self.names.search(text) else self._words_of(text)

    def _words_of(self, text: str) -> bytes:
        """The same for a text without names of added tokens."""
        return self._plain(text)


class _SpaceRun(Exception):
    """Several blanks in a row: their split depends on what follows."""


def _shown_bytes() -> dict[str, int]:
    """A byte-level model's alphabet: printable bytes stand for themselves, the others from U+0100 on."""
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in shown]
    return {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}


def _merger(spec: dict, pieces: str, end: str = "") -> tiktoken.Encoding:
    """The file's merges for many short calls: every merge makes one token, and earlier ones have lower ids."""
    byte, suffix = _shown_bytes(), spec["model"].get("end_of_word_suffix") or None
    special = {x["content"] for x in spec["added_tokens"]}
    ranks = {}
    for token, i in spec["model"]["vocab"].items():
        if token not in special:
            ends = bool(suffix) and token.endswith(suffix)
            ranks[bytes(byte[c] for c in (token.removesuffix(suffix) if ends else token)) + end.encode() * ends] = i
    return tiktoken.Encoding("merges", pat_str=pieces, mergeable_ranks=ranks, special_tokens={})


class ByteLevelEncoder(PlainEncoder):
    """Byte-level BPE whose pieces take one leading space."""

    PIECES = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
    CHUNKS = re.compile(f" ?[^{SPACE}]+|[{SPACE}]+(?![^{SPACE}])|[{SPACE}]+")
    BLANK = re.compile(f"[{SPACE}]")

    def __init__(self, path: str, spec: dict):
        super().__init__(path)
        self.merge = _merger(spec, self.PIECES).encode_ordinary
        self.chunks = _Words(self._chunk)
        self.after_space = _Words(self._after_space)

    def _chunk(self, chunk: str) -> bytes:
        return array("I", self.merge(chunk)).tobytes()

    def _after_space(self, word: str) -> bytes:
        if not word or self.BLANK.match(word[-1]) or self.BLANK.match(word[0]):
            raise _SpaceRun
        return b"".join(map(self.chunks.__getitem__, self.CHUNKS.findall(" " + word))) if self.BLANK.search(word) else self._chunk(" " + word)

    def _words_of(self, text: str) -> bytes:
        first, *rest = text.split(" ")
        if first and not self.BLANK.match(first[-1]):
            try:
                return b"".join(map(self.chunks.__getitem__, self.CHUNKS.findall(first))) + b"".join(map(self.after_space.__getitem__, rest))
            except _SpaceRun:
                pass
        return b"".join(map(self.chunks.__getitem__, self.CHUNKS.findall(text)))


class LowerWordEncoder(PlainEncoder):
    """BPE over lower-cased words with an end mark; white space separates words and has no ids."""

    PIECES = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+")
    LATIN = re.compile("[\x21-\x7e\xa1-\xac\xae-įı-ſ]*")  # composed letters, each lower-cased alone
    WORDS = re.compile("[^\t-\r ]+")
    END = "\0"

    def __init__(self, path: str, spec: dict):
        super().__init__(path)
        self.merge = _merger(spec, f"[^{self.END}]+{self.END}", self.END).encode_ordinary
        self.words = _Words(self._word)

    def _word(self, word: str) -> bytes:
        if not self.LATIN.fullmatch(word):
            return self._plain(word)
        word = word.lower()
        return array("I", self.merge(word + self.END if word.isalpha() else self.PIECES.sub("\\g<0>" + self.END, word))).tobytes()

    def _words_of(self, text: str) -> bytes:
        odd = any(c in text for c in "\x1c\x1d\x1e\x1f")  # str.split() would split at these
        return b"".join(map(self.words.__getitem__, self.WORDS.findall(text) if odd else text.split()))


@lru_cache(maxsize=4)
def encoder(path: str) -> PlainEncoder:
    """The encoder that fits the tokenizer file; one for each Python worker and file."""
    with open(path, encoding="utf-8") as file:
        spec = json.load(file)
    before, model = spec["pre_tokenizer"] or {}, spec["model"]
    if model["type"] != "BPE" or model.get("ignore_merges") or model.get("dropout"):
        return PlainEncoder(path)
    if before.get("type") == "ByteLevel" and before["use_regex"] and not before["add_prefix_space"] and not spec["normalizer"]:
        return ByteLevelEncoder(path, spec)
    steps = [x.get("pattern", {}).get("Regex") for x in before.get("pretokenizers", [])]
    cleaning = [x["type"] for x in (spec["normalizer"] or {}).get("normalizers", [])]
    if steps[:1] == [LowerWordEncoder.PIECES.pattern] and cleaning == ["NFC", "Replace", "Lowercase"]:
        return LowerWordEncoder(path, spec)
    return PlainEncoder(path)
