"""Tokenizer splitting rules compiled into finite-state transducers.

A tokenizer's regular expression first cuts a text into pieces (words with their
leading space, digits, punctuation, white space).  That rule is regular, so it is
compiled here into a deterministic automaton over character classes.  Each
transition says whether a piece begins at the current character, at the one
before it (when the rule had to look one character ahead), or both.

An automaton looks sequential, but a chunk of text is just a map from the state
before it to the state after it, and maps compose.  ``piece_starts`` runs all
chunks at once from every state, composes the maps in a parallel prefix scan,
and runs the chunks again from their now known first states.
"""

from __future__ import annotations

import sys
from functools import cache

import numpy as np
import regex

#: Character classes.  The letters of the English contractions 's 't 'm 'd 're 've 'll have their own.
LETTER, NUMBER, SPACE, BLANK, SYMBOL, QUOTE, LETTER_STMD, LETTER_RV, LETTER_L, LETTER_E, END = range(11)
_LETTERS = (LETTER, LETTER_STMD, LETTER_RV, LETTER_L, LETTER_E)
_WHITE_SPACE = "\t\n\v\f\r \x85\xa0                　"

#: States, named for what the last characters were.
FRESH, WORD, DIGITS, SYMBOLS, ONE_SPACE, SPACES, ONE_BLANK, BLANKS, APOSTROPHE, QUOTE_RV, QUOTE_L = range(11)
HERE, BEFORE = 1, 2
CHUNK = 128


@cache
def character_classes() -> np.ndarray:
    """The class of every code point."""
    table = np.full(sys.maxunicode + 1, SYMBOL, np.uint8)
    everything = "".join(map(chr, range(0xD800))) + "?" * 0x800 + "".join(map(chr, range(0xE000, sys.maxunicode + 1)))
    for pattern, kind in ((r"\p{L}+", LETTER), (r"\p{N}+", NUMBER)):
        for run in regex.finditer(pattern, everything):
            table[run.start() : run.end()] = kind
    for characters, kind in ((_WHITE_SPACE, BLANK), (" ", SPACE), ("'", QUOTE), ("stmd", LETTER_STMD), ("rv", LETTER_RV), ("l", LETTER_L), ("e", LETTER_E)):
        table[[ord(c) for c in characters]] = kind
    return table


def _enter(kind: int) -> int:
    """The state after a piece begins with a character of this class."""
    return {NUMBER: DIGITS, SPACE: ONE_SPACE, BLANK: ONE_BLANK, SYMBOL: SYMBOLS, QUOTE: APOSTROPHE}.get(kind, WORD)


def _step(state: int, kind: int, spaces_join: bool, single_digits: bool) -> tuple[int, int]:
    """Next state and marks of one transition."""
    letter, symbol, white = kind in _LETTERS, kind in (SYMBOL, QUOTE), kind in (SPACE, BLANK)
    if kind == END:
        return FRESH, BEFORE if state in (QUOTE_RV, QUOTE_L) else 0
    if state == WORD and letter or state == SYMBOLS and symbol:
        return state, 0
    if state == DIGITS and kind == NUMBER and not single_digits:
        return state, 0
    if state in (ONE_SPACE, SPACES, ONE_BLANK, BLANKS):
        if white:
            return (SPACES if kind == SPACE else BLANKS), 0
        # The last white space of a longer run is a piece of its own, or leads the next piece if it is a space.
        split = BEFORE if state in (SPACES, BLANKS) else 0
        if spaces_join and state in (ONE_SPACE, SPACES):
            return (SYMBOLS if symbol else _enter(kind)), split
        return _enter(kind), split | HERE
    if state == APOSTROPHE:
        if kind in (LETTER_STMD, LETTER_RV, LETTER_L):
            return {LETTER_STMD: FRESH, LETTER_RV: QUOTE_RV, LETTER_L: QUOTE_L}[kind], 0
        if symbol:
            return SYMBOLS, 0
    if state in (QUOTE_RV, QUOTE_L):
        if kind == (LETTER_E if state == QUOTE_RV else LETTER_L):
            return FRESH, 0
        # No contraction after all: the word began at the letter after the quote.
        return (WORD, BEFORE) if letter else (_enter(kind), BEFORE | HERE)
    return _enter(kind), HERE


@cache
def compiled(spaces_join: bool, single_digits: bool) -> tuple[np.ndarray, np.ndarray]:
    """Next states and marks, indexed by class * 16 + state.

    ``spaces_join``: a space leads the word after it.  ``single_digits``: each digit is a piece.
    """
    table = np.zeros((2, 256), np.uint8)
    for kind in range(END + 1):
        for state in range(QUOTE_L + 1):
            table[:, kind * 16 + state] = _step(state, kind, spaces_join, single_digits)
    return table[0], table[1]


def piece_starts(kinds: np.ndarray, rule: tuple[np.ndarray, np.ndarray]) -> np.ndarray:
    """Marks, at each character of a stream of classes, where pieces begin; texts end with END."""
    move, marks = rule
    n = len(kinds)
    rows = -(-max(n, 1) // CHUNK)
    padded = np.full(rows * CHUNK, END, np.uint8)
    padded[:n] = kinds
    columns = np.ascontiguousarray(padded.reshape(rows, CHUNK).T) << 4
    # The state that each chunk leaves, for every state it may be entered with.
    maps = np.repeat(np.arange(QUOTE_L + 1, dtype=np.uint8)[:, None], rows, axis=1)
    for column in columns:
        maps = move[column | maps]
    # Parallel prefix scan: after round r a map covers the 2**r chunks up to its own.
    reach = 1
    while reach < rows:
        maps = np.concatenate([maps[:, :reach], np.take_along_axis(maps[:, reach:], maps[:, :-reach], axis=0)], axis=1)
        reach *= 2
    state = np.concatenate([[np.uint8(FRESH)], maps[FRESH, :-1]])
    found = np.empty((CHUNK, rows), np.uint8)
    for i, column in enumerate(columns):
        at = column | state
        found[i] = marks[at]
        state = move[at]
    found = found.T.reshape(-1)
    starts = (found & HERE).astype(bool)
    starts[:-1] |= (found[1:] & BEFORE).astype(bool)
    return starts[:n]
