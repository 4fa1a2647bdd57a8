"""Encoding batches of texts with a tokenizer file, each distinct piece of text only once.

Encoding a text and encoding its pieces give the same ids if the text is cut
only where the tokenizer itself always starts a new word:

* byte-level BPE keeps spaces at the front of words, so a text may be cut
  before a space that a visible character follows;
* a tokenizer that drops white space may be cut at any space or line end.

Any other tokenizer gets whole texts.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Callable
from itertools import chain, islice

import numpy as np
import regex

from ringlake.llm import common

# About as much memory as a worker may take to remember pieces; beyond that it starts anew.
REMEMBERED_BYTES = 128 << 20
# What a piece takes beside its letters: objects and table entries.
PIECE_BYTES = 400
BATCH_BYTES = 1 << 20

_BEFORE_WORD = re.compile(r"(?= \S)")
_LONE_SPACE = re.compile(r" (?!\S)")
# Latin letters with and without accents, and signs: no normal form changes them.
_LATIN = re.compile("[\x20-\u024f]*")
# Byte-level vocabularies write each byte as a visible character; these bytes are not their own.
_HIDDEN_BYTES = [*range(0x21), *range(0x7F, 0xA1), 0xAD]
_BYTE_LETTERS = {byte: 0x100 + i for i, byte in enumerate(_HIDDEN_BYTES)}


def cut_before_words(text: str) -> list[str]:
    if _LONE_SPACE.search(text):
        return _BEFORE_WORD.split(text)
    head, *rest = text.split(" ")
    return [head, *[" " + word for word in rest]]


def cut_at_spaces(text: str) -> list[str]:
    return text.replace("\n", " ").split(" ")


class _Numbered(dict):
    def __missing__(self, key: str) -> int:
        self[key] = number = len(self)
        return number


class PieceEncoder:
    """Encodes lists of texts into ids: cuts them into pieces and encodes each distinct piece once."""

    def __init__(self, cut: Callable[[str], list[str]], encode: Callable[[list[str]], list[list[int]]]):
        self._cut, self._encode = cut, encode
        self._small: Callable[[str], list[int]] | None = None
        self._forget()

    def _forget(self) -> None:
        self._seen = _Numbered()
        self._flat, self._ends, self._size = np.empty(0, np.uint32), np.zeros(1, np.int64), 0
        if self._small:
            self._known.clear()

    def _learn(self) -> None:
        """Encode the pieces seen for the first time, in batches of about equal bytes."""
        new = list(islice(self._seen, len(self._ends) - 1, None))
        self._size += sum(map(len, new)) + PIECE_BYTES * len(new)
        ids: list[list[int]] = [[]] * len(new)
        left = []
        for i, piece in enumerate(new):
            if self._small and piece.isprintable() and _LATIN.fullmatch(piece) and "<|" not in piece:
                ids[i] = self._small(piece)
            else:
                left.append(i)
        at, size = 0, 0
        for end, i in enumerate(left, 1):
            size += len(new[i]) + 16
            if size >= BATCH_BYTES or end == len(left):
                for j, found in zip(left[at:end], self._encode([new[j] for j in left[at:end]]), strict=True):
                    ids[j] = found
                at, size = end, 0
        lengths = np.fromiter(map(len, ids), np.int64, len(ids))
        self._ends = np.concatenate((self._ends, self._ends[-1] + np.cumsum(lengths)))
        self._flat = np.concatenate((self._flat, np.fromiter(chain.from_iterable(ids), np.uint32, lengths.sum())))

    def _pieces(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The number of each piece of the texts, and where each text's pieces end."""
        if self._size > REMEMBERED_BYTES:
            self._forget()
        cut = [self._cut(text) for text in texts]
        counts = np.fromiter(map(len, cut), np.int64, len(cut))
        refs = np.fromiter(map(self._seen.__getitem__, chain.from_iterable(cut)), np.int64, counts.sum())
        if len(self._seen) >= len(self._ends):
            self._learn()
        return refs, np.cumsum(counts)

    def lengths(self, texts: list[str]) -> np.ndarray:
        """Number of ids of each text."""
        refs, ends = self._pieces(texts)
        sums = np.concatenate(([0], np.cumsum(np.diff(self._ends)[refs])))[ends]
        return np.diff(sums, prepend=0)

    def ids(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts one after the other, and where each text's ids end."""
        refs, ends = self._pieces(texts)
        lengths = np.diff(self._ends)[refs]
        flat = self._flat[common.gathered(self._ends[refs], lengths)]
        return flat, np.concatenate(([0], np.cumsum(lengths)))[ends]


class TextEncoder(PieceEncoder):
    """A tokenizer file (.json or .model) that encodes lists of texts into ids.

    Special strings inside texts are handled as the tokenizer's library does by
    default; none are added, and nothing is cut off or padded.
    """

    def __init__(self, path: str):
        if path.endswith(".model"):
            import sentencepiece
            model = sentencepiece.SentencePieceProcessor(model_file=path)
            super().__init__(lambda text: [text], lambda texts: model.encode(texts, num_threads=1))
        else:
            os.environ["TOKENIZERS_PARALLELISM"] = "false"
            from tokenizers import Tokenizer
            tokenizer = Tokenizer.from_file(path)
            tokenizer.no_truncation()
            tokenizer.no_padding()
            super().__init__(lambda text: [text], lambda texts: [e.ids for e in tokenizer.encode_batch_fast(texts, add_special_tokens=False)])
            self._choose_cut(tokenizer, json.loads(tokenizer.to_str()))

    def _choose_cut(self, tokenizer, config: dict) -> None:
        words, normal = config["pre_tokenizer"] or {}, config["normalizer"]
        plain = not any(" " in t["content"] or t["lstrip"] or t["rstrip"] for t in config["added_tokens"])
        if plain and normal is None and words.get("type") == "ByteLevel" and words["use_regex"] and not words["add_prefix_space"]:
            self._cut = cut_before_words
        steps = [s["type"] for s in (normal or {}).get("normalizers", [])]
        first = (words.get("pretokenizers") or [{}])[0]
        if plain and steps == ["NFC", "Replace", "Lowercase"] and first.get("behavior") == "Removed" and first["invert"]:
            self._cut = cut_at_spaces
            find, model, known = regex.compile(first["pattern"]["Regex"]).findall, tokenizer.model, {}

            def small(word: str) -> list[int]:
                # Latin text needs only lower case, the split pattern and its bytes' letters before the merges.
                ids: list[int] = []
                for part in find(word.lower()):
                    if part not in known:
                        letters = part if part.isascii() else part.encode().decode("latin-1").translate(_BYTE_LETTERS)
                        known[part] = [t.id for t in model.tokenize(letters)]
                    ids += known[part]
                return ids

            self._small, self._known = small, known


_ENCODERS: dict[str, TextEncoder] = {}


def encoder(path: str) -> TextEncoder:
    """The worker's encoder for a tokenizer file, kept between tasks."""
    if path not in _ENCODERS:
        _ENCODERS[path] = TextEncoder(path)
    return _ENCODERS[path]


def forget_encoders() -> None:
    """Give back the memory of the worker's encoders; the next use makes new ones."""
    _ENCODERS.clear()
