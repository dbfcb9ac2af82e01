"""Cut texts where no token can cross, so that every distinct word is tokenised once.

A word is a run of blanks and the characters up to the next blank.  Tokens of
byte-level vocabularies, and of piece vocabularies without a blank inside a
piece, never reach from one word into the next.
"""

from __future__ import annotations

import json
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
_BLANK = r"\s\x0b\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}"
#: Bytes of text that are worked on at once.
SLICE_BYTES = 8 << 20


def vocabulary_path(name: str) -> str:
    """A vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def byte_of_letter() -> dict[str, int]:
    """Byte-level vocabularies write printable Latin-1 bytes as themselves and the others as letters from U+0100 on."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(0x100 + i): b for i, b in enumerate(others)}


class ByteVocabulary:
    """Entries and merges of a byte-level vocabulary file."""

    def __init__(self, data: bytes):
        content = json.loads(data)
        if content["model"]["type"] != "BPE" or (content["pre_tokenizer"] or {}).get("type") != "ByteLevel":
            raise ValueError("not a byte-level vocabulary")
        letters = byte_of_letter()
        self.ids = {bytes(letters[c] for c in entry): i for entry, i in content["model"]["vocab"].items()}
        pairs = [m.split(" ") if isinstance(m, str) else m for m in content["model"]["merges"]]
        entry = content["model"]["vocab"]
        #: (left id, right id, merged id), the merge tried first coming first
        self.merges = [(entry[a], entry[b], entry[a + b]) for a, b in pairs]
        self.special = {t["content"]: t["id"] for t in content["added_tokens"]}


def slices(batch: pa.RecordBatch, text: int, size: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut a batch into parts of about ``size`` bytes of text, one row at least."""
    ends = np.cumsum(pc.fill_null(pc.binary_length(batch.column(text)), 0).to_numpy(zero_copy_only=False))
    start = 0
    while start < len(batch):
        stop = int(np.searchsorted(ends, (ends[start - 1] if start else 0) + size, side="right"))
        stop = max(stop, start + 1)
        yield batch.slice(start, stop - start)
        start = stop


def cut(texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
    """The words of all texts in a row, and how many each text has.

    An empty word stands for an empty text, and may stand before a blank at the start of a text.
    """
    mark = next(c for c in map(chr, range(0x10FFFF, 0xE000, -1)) if not pc.any(pc.match_substring(texts, c)).as_py())
    spaced = pc.match_substring_regex(texts, f"[{_BLANK}] ")
    plain = pc.replace_substring(pc.if_else(spaced, "", texts), " ", f"{mark} ")
    runs = pc.replace_substring_regex(pc.if_else(spaced, texts, ""), f"([^{_BLANK}]) ", f"\\1{mark} ")
    words = pc.split_pattern(pc.if_else(spaced, runs, plain), mark)
    return words.flatten().dictionary_encode(), pc.list_value_length(words).to_numpy()


def spread(code: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Where the values of each coded word lie among the values of all distinct words, one word after another."""
    taken = sizes[code]
    ends = np.cumsum(taken)
    return np.repeat((np.cumsum(sizes) - sizes)[code] - (ends - taken), taken) + np.arange(ends[-1] if len(ends) else 0)
