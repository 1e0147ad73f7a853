"""Tokenize text columns by piece, with the results of a tokenizer file's own library.

Byte-pair merges never cross the pieces that the splitting rule makes, so a text's
tokens are those of its pieces in turn.  The splitting runs as a compiled
transducer (``splitting``).  The library tokenizes each distinct piece once per
Python worker; after that, the piece's end emits its tokens from a table of
sorted hashes.
"""

from __future__ import annotations

import json
import re
import unicodedata
from functools import cache
from itertools import chain

import numpy as np
import pyarrow as pa

from txnscope.llm.hashing import span_hashes, text_bytes
from txnscope.llm.splitting import BLANK, END, LETTER, NUMBER, SPACE, SYMBOL, character_classes, compiled, piece_starts

#: Entries after which a worker starts its table anew, which bounds its memory.
TABLE_ENTRIES = 3_000_000


@cache
def _byte_letters() -> np.ndarray:
    """The character that stands for each byte in byte-level vocabularies: itself if visible, else one from 256 on."""
    visible = [*range(33, 127), *range(161, 173), *range(174, 256)]
    letters = np.zeros(256, np.uint32)
    letters[visible] = visible
    hidden = np.setdiff1d(np.arange(256), visible)
    letters[hidden] = 256 + np.arange(len(hidden))
    return letters


def library_classes(pre_tokenizer) -> np.ndarray:
    """The class of every code point, as the library's own splitting has it.

    The library may follow another version of Unicode than Python: it is asked about the letters and
    numbers that Python's character data lacks.  Each stands between two letters and between two marks
    there; it belongs to the kind that it does not part from.
    """
    classes = character_classes().copy()
    open_ = np.array([c for c in np.flatnonzero(classes != SYMBOL).tolist() if unicodedata.category(chr(c)) == "Cn"], np.int64)

    def joins(neighbour: str) -> np.ndarray:
        text = "".join(f" {neighbour}{chr(c)}{neighbour}" for c in open_)
        starts = [span[0] for _, span in pre_tokenizer.pre_tokenize_str(text)]
        return ~np.isin(np.arange(len(open_)) * 4 + 2, starts)

    classes[open_] = np.where(joins("a"), LETTER, np.where(joins("!"), SYMBOL, NUMBER))
    return classes


class PieceTokenizer:
    """A ``tokenizers`` file whose splitting rule is one of the two known below."""

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        with open(path, encoding="utf-8") as f:
            settings = json.load(f)
        self.library = Tokenizer.from_file(path)
        self.library.no_truncation()
        self.library.no_padding()
        self.special = {t["content"]: t["id"] for t in settings["added_tokens"]}
        self.any_special = re.compile("|".join(map(re.escape, sorted(self.special))) or r"(?!)")
        self.lower = settings["normalizer"] is not None
        self.classes = library_classes(self.library.pre_tokenizer)
        self.rule = compiled(spaces_join=not self.lower, single_digits=self.lower)
        self._forget()

    def _forget(self) -> None:
        self.known = np.empty(0, np.uint64)
        self.length = np.empty(0, np.int64)
        self.offset = np.empty(0, np.int64)
        self.ids = np.empty(0, np.uint32)

    def _normalized(self, text: str) -> str:
        """NFC and lower case, one character at a time (a capital sigma has one lower case only)."""
        return text if text.isascii() and not self.lower else unicodedata.normalize("NFC", text).replace("Σ", "σ").lower()

    def _learn(self, hashes: np.ndarray, data: np.ndarray, start: np.ndarray, end: np.ndarray) -> None:
        """Tokenize pieces that the table lacks and file them under their hashes (sorted, distinct)."""
        size = end - start
        to = np.cumsum(size)
        spelled = _byte_letters()[data[np.repeat(start - to + size, size) + np.arange(size.sum())]]
        spelled, merge = spelled.tobytes().decode("utf-32-le"), self.library.model.tokenize
        ids = [[t.id for t in merge(spelled[a:b])] for a, b in zip((to - size).tolist(), to.tolist(), strict=True)]
        length = np.fromiter(map(len, ids), np.int64, len(ids))
        offset = len(self.ids) + np.cumsum(length) - length
        self.ids = np.concatenate([self.ids, np.fromiter(chain.from_iterable(ids), np.uint32, int(length.sum()))])
        at = np.searchsorted(self.known, hashes)
        self.known = np.insert(self.known, at, hashes)
        self.length = np.insert(self.length, at, length)
        self.offset = np.insert(self.offset, at, offset)

    def _lookup(self, data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        """The table's entry for each piece data[start:end]."""
        distinct, first, inverse = np.unique(span_hashes(data, start, end), return_index=True, return_inverse=True)
        at = np.searchsorted(self.known, distinct)
        new = np.ones(len(distinct), bool)
        inside = at < len(self.known)
        new[inside] = self.known[at[inside]] != distinct[inside]
        if new.any():
            if len(self.known) > TABLE_ENTRIES:
                self._forget()
                new[:] = True
            self._learn(distinct[new], data, start[first[new]], end[first[new]])
            at = np.searchsorted(self.known, distinct)
        return at[inverse]

    def _segments(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
        """The texts cut at special tokens: segments, each one's text, and the id after it (-1: none)."""
        out, owner, after = [], [], []
        for row, text in enumerate(texts.to_pylist()):
            text, at = text or "", 0
            for special in self.any_special.finditer(text):
                out.append(text[at : special.start()])
                after.append(self.special[special[0]])
                at = special.end()
            if at < len(text):
                out.append(text[at:])
                after.append(-1)
            owner += [row] * (len(out) - len(owner))
        if self.lower:
            out = [self._normalized(segment) for segment in out]
        return pa.array(out, pa.large_string()), np.array(owner, np.int64), np.array(after, np.int64)

    def _pieces(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """For every piece of the texts in turn: the text's row and the piece's entry in the table."""
        data, bounds = text_bytes(texts)
        leads = np.flatnonzero((data & 0xC0) != 0x80)
        codes = np.frombuffer(data.tobytes().decode().encode("utf-32-le"), np.uint32)
        ends = np.searchsorted(leads, bounds[1:])
        kinds = np.insert(self.classes[codes], ends, END)
        real = np.ones(len(kinds), bool)
        real[ends + np.arange(len(ends))] = False
        first = np.flatnonzero(piece_starts(kinds, self.rule)[real])
        start = leads[first]
        row = np.searchsorted(bounds, start, "right") - 1
        end = np.minimum(np.append(start[1:], len(data)), bounds[row + 1])
        if self.lower:  # white space parts pieces but is none itself
            keep = ~np.isin(self.classes[codes[first]], (SPACE, BLANK))
            start, end, row = start[keep], end[keep], row[keep]
        return row, self._lookup(data, start, end)

    def _has_special(self, texts: pa.Array) -> bool:
        return any(pa.compute.any(pa.compute.match_substring(texts, s)).as_py() for s in self.special)

    def counts(self, texts: pa.Array) -> np.ndarray:
        """The number of tokens of each text."""
        total = np.zeros(len(texts), np.int64)
        if self.lower or self._has_special(texts):
            segments, owner, after = self._segments(texts)
            np.add.at(total, owner, (after >= 0).astype(np.int64))
        else:
            segments, owner = texts, np.arange(len(texts))
        row, entry = self._pieces(segments)
        np.add.at(total, owner, np.bincount(row, self.length[entry], len(segments)).astype(np.int64))
        return total

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All token ids in turn, and each text's bounds among them."""
        segments, owner, after = self._segments(texts)
        row, entry = self._pieces(segments)
        length, offset = self.length[entry], self.offset[entry]
        ids = self.ids[np.repeat(offset - np.cumsum(length) + length, length) + np.arange(length.sum())]
        per_segment = np.bincount(row, length, len(segments)).astype(np.int64)
        special = np.flatnonzero(after >= 0)
        ids = np.insert(ids, np.cumsum(per_segment)[special], after[special].astype(np.uint32))
        per_text = np.bincount(owner, per_segment + (after >= 0), len(texts)).astype(np.int64)
        return ids, np.concatenate([[0], np.cumsum(per_text)])


@cache
def tokenizer(path: str) -> PieceTokenizer:
    """The tokenizer of a file, loaded once per Python worker."""
    return PieceTokenizer(path)
