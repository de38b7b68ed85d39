"""Token ids of whole columns of text, by a word-level BPE tokenizer file."""

from __future__ import annotations

import os
import re
import unicodedata
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from tokenizers import Tokenizer

#: File of the default tokenizer, in the folder that TOKENIZER_DIR names.
WORD_BPE = "word_bpe_49k.json"
#: Words whose ids are remembered, at most.
REMEMBERED = 500_000
#: How the tokenizer cuts a word in lower case before it looks for pieces.
_CUT = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+")
_CUT_ASCII = re.compile(r"'s|'t|'re|'ve|'m|'ll|'d|[a-z]+|[0-9]|[^\sa-z0-9]+")


def default_tokenizer() -> str:
    """Path of the default tokenizer file."""
    return os.path.join(os.environ["TOKENIZER_DIR"], WORD_BPE)


def _byte_letters() -> dict[int, str]:
    """The printable letter that stands for each byte in a byte-level vocabulary."""
    plain = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = (x for x in range(256) if x not in plain)
    return {x: chr(x) for x in plain} | {x: chr(256 + i) for i, x in enumerate(others)}


class WordTokenizer:
    """Encodes each distinct word once.

    The tokenizer drops white space and never looks across it, so a text's ids are those of its
    words in turn; the tests compare them with those of whole texts.
    """

    def __init__(self, path: str):
        self._whole = Tokenizer.from_file(path)
        self._pieces = self._whole.model
        self._letters = _byte_letters()
        self._known: dict[str, list[int]] = {}

    def _encode(self, word: str) -> list[int]:
        if "<|" in word or not word.isprintable():  # may hold a special token or characters that the tokenizer changes
            return self._whole.encode(word, add_special_tokens=False).ids
        if word.isascii():
            return [x.id for part in _CUT_ASCII.findall(word.lower()) for x in self._pieces.tokenize(part)]
        word = "".join(c.lower() for c in unicodedata.normalize("NFC", word))
        parts = (part.encode().decode("latin-1").translate(self._letters) for part in _CUT.findall(word))
        return [x.id for part in parts for x in self._pieces.tokenize(part)]

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids in one array, and the n + 1 bounds of the texts' ids in it; null is empty."""
        split = pc.ascii_split_whitespace(pc.fill_null(texts, ""))
        found = split.flatten().dictionary_encode()
        if len(self._known) > REMEMBERED:
            self._known.clear()
        known, ids = self._known, []
        for word in found.dictionary.to_pylist():
            mine = known.get(word)
            if mine is None:
                mine = known[word] = self._encode(word)
            ids.append(mine)
        sizes = np.fromiter(map(len, ids), np.int64, len(ids))
        flat = np.fromiter(chain.from_iterable(ids), np.uint32, int(sizes.sum()))
        word = found.indices.to_numpy(zero_copy_only=False)
        n = sizes[word]
        ends = np.cumsum(n)
        first = np.cumsum(sizes) - sizes
        out = flat[np.repeat(first[word] - ends + n, n) + np.arange(ends[-1] if len(ends) else 0)]
        at = np.concatenate([[0], np.cumsum(pc.list_value_length(split).to_numpy(zero_copy_only=False))]).astype(np.int64)
        return out, np.concatenate([[0], ends])[at]


def in_parts(batch: pa.RecordBatch, column: int, most: int = 8 << 20):
    """Slices of a batch with about ``most`` bytes of text each, and one row at least."""
    sizes = np.cumsum(pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False))
    start = 0
    while start < batch.num_rows:
        before = sizes[start - 1] if start else 0
        end = max(int(np.searchsorted(sizes, before + most, side="right")), start + 1)
        yield batch.slice(start, end - start)
        start = end
