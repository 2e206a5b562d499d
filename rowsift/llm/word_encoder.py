"""Whole-text token ids from a tokenizers file, encoding each distinct word once.

Byte-pair tokenizers never merge across the places where their splitter cuts, so
the ids of a text are those of its words in order. A text is cut only where the
splitter certainly cuts; the library encodes every word not seen before, and all
other texts, unless their splitter is a known one, are encoded whole.
"""

from __future__ import annotations

import functools
import json
import os
import re
import struct
from collections.abc import Callable, Iterable, Iterator

import numpy as np

#: Token ids travel as little-endian unsigned 32-bit integers.
ID_TYPE = np.dtype("<u4")
_TWO_SPACES = re.compile(r"\s\s")


def tokenizer_file(name: str) -> str:
    """Path of a vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@functools.lru_cache(maxsize=1)
def shared_encoder(vocabulary: str) -> WordEncoder:
    """The encoder of this Python process, kept from one task to the next."""
    return WordEncoder(vocabulary)


def read_vocabulary(path: str) -> str:
    """The text of a tokenizer file, to be sent to the tasks with their function."""
    with open(path, encoding="utf-8") as file:
        return file.read()


class WordEncoder:
    """Encodes texts to packed ids; strings of special tokens count as ordinary text.

    ``remembered`` bounds the words kept, and with them the memory of a task.
    """

    def __init__(self, vocabulary: str, remembered: int = 1_000_000):
        from tokenizers import Tokenizer

        self._library = Tokenizer.from_str(vocabulary)
        self._library.encode_special_tokens = True
        self._cut, self._lower = _splitter(json.loads(vocabulary))
        self._letters = {}
        if self._cut is not _whole:
            for letter in " " + _LETTERS:
                if mapped := self._library.pre_tokenizer.pre_tokenize_str(letter):
                    self._letters[ord(letter)] = mapped[0][0]
        self._words = _Words(self._encode_word)
        self._remembered = remembered

    def encode(self, texts: Iterable[str | None]) -> Iterator[bytes]:
        """The packed ids of each text, in order; null counts as empty."""
        words = self._words
        for text in texts:
            yield b"".join(map(words.__getitem__, self._cut(text or "")))
            if len(words) > self._remembered:
                words.clear()

    def _encode_word(self, word: str) -> bytes:
        # Letters with a space before and marks after them are two units for
        # the tokenizer's splitter, so the merges can be asked for directly.
        simple = self._letters and _SIMPLE.fullmatch(word)
        if not simple:
            return _packed(self._library.encode(word, add_special_tokens=False).ids)
        stem, marks = simple.groups()
        return self._merge(stem.lower() if self._lower else stem) + (self._merge(marks) if marks else b"")

    def _merge(self, unit: str) -> bytes:
        found = self._words.get(unit)
        if found is None:
            mapped = unit if unit.isascii() and unit[0] != " " else unit.translate(self._letters)
            found = self._words[unit] = _packed([t.id for t in self._library.model.tokenize(mapped)])
        return found


class _Words(dict):
    """The packed ids of words; a new word is encoded when it is looked up."""

    def __init__(self, encode: Callable[[str], bytes]):
        super().__init__()
        self._encode = encode

    def __missing__(self, word: str) -> bytes:
        found = self[word] = self._encode(word)
        return found


_LETTERS = "".join(map(chr, [*range(0xC0, 0xD7), *range(0xD8, 0xF7), *range(0xF8, 0x100)]))
_SIMPLE = re.compile(f"( ?[a-zA-Z{_LETTERS}]+)([.,;:!?*#$%&]*)")


_PACK = [struct.Struct(f"<{n}I").pack for n in range(16)]


def _packed(ids: list[int]) -> bytes:
    return _PACK[len(ids)](*ids) if len(ids) < 16 else struct.pack(f"<{len(ids)}I", *ids)


def _splitter(spec: dict):
    """How texts may be cut for this tokenizer without changing their ids, and
    whether it lowers letters."""
    before = spec.get("pre_tokenizer") or {}
    first = before.get("pretokenizers", [before])[0]
    if first.get("type") == "ByteLevel" and first.get("use_regex") and not first.get("add_prefix_space") \
            and not spec.get("normalizer"):
        return _keep_spaces, False
    if first.get("type") == "Split" and first.get("behavior") == "Removed" and first.get("invert") \
            and r"[^\s\p{L}\p{N}]+" in first["pattern"].get("Regex", "") and "Lowercase" in str(spec.get("normalizer")):
        return _drop_spaces, True
    return _whole, False


def _whole(text: str) -> list[str]:
    return [text]


def _keep_spaces(text: str) -> list[str]:
    # After other characters, a lone space starts a new word and a lone line
    # break is a unit of its own.
    if "\x00" in text or _TWO_SPACES.search(text):
        return [text]
    return text.replace("\n", "\x00\n\x00").replace(" ", "\x00 ").split("\x00")


def _drop_spaces(text: str) -> list[str]:
    return text.replace("\n", " ").split(" ")
