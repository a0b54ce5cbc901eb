"""Counts that describe whole texts and their lines, for many texts at once."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from quarry.llm.wordhash import SPACE, Words, byte_runs, byte_set, covered, mix, words_of

SYMBOLS = byte_set(b"#*$%&|<>")
UPPER = byte_set(bytes(range(65, 91)))
DIGITS = byte_set(b"0123456789")
MARKS = byte_set(b"!?;:@_=~^/\\[]{}()+\"")
#: Bytes that begin a character and are not white space: as many as there are code points in words.
CHARACTERS = ~SPACE
CHARACTERS[0x80:0xC0] = False
REPEAT_WINDOW = 8


def sums(flags: np.ndarray, begins: np.ndarray) -> np.ndarray:
    """The number of True between each two positions."""
    total = np.zeros(len(flags) + 1, np.int64)
    np.cumsum(flags, out=total[1:])
    return np.diff(total[begins])


def first_of(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each key, whether it is the first of its value, and how often the value occurs."""
    _, index, inverse, counts = np.unique(keys, return_index=True, return_inverse=True, return_counts=True)
    first = np.zeros(len(keys), bool)
    first[index] = True
    return first, counts[inverse]


@dataclass
class Lines:
    """Of each line: its text's position, start and end in the bytes, words, and whether an earlier one equals it."""

    text: np.ndarray
    start: np.ndarray
    end: np.ndarray
    words: np.ndarray
    again: np.ndarray


def lines_of(words: Words) -> Lines:
    """The lines of each text, which line feeds separate."""
    end = np.flatnonzero(words.data == 10)
    start = np.concatenate([[0], end[:-1] + 1]).astype(np.int64) if len(end) else end
    text = np.searchsorted(words.begins, start, side="right") - 1
    count = np.diff(np.searchsorted(words.start, np.append(start, len(words.data))))
    first, _ = first_of(byte_runs(words.data, start, end) + mix(text.astype(np.uint64)))
    return Lines(text, start, end, count, ~first & (count > 0))


def repeated_words(words: Words) -> np.ndarray:
    """For each word, whether a window of 8 words that its text holds twice or more covers it."""
    hashes, at = words.windows(REPEAT_WINDOW)
    if not len(at):
        return np.zeros(len(words.hashes), bool)
    _, counts = first_of(hashes + mix(words.owner()[at].astype(np.uint64)))
    return covered(at[counts > 1], REPEAT_WINDOW, len(words.hashes))


@dataclass
class Measures:
    """The words, lines and repeated words of some texts."""

    words: Words
    lines: Lines
    repeated: np.ndarray

    def in_texts(self, table: np.ndarray) -> np.ndarray:
        """How many bytes of each text are in a table."""
        return sums(table[self.words.data], self.words.begins)

    def in_lines(self, table: np.ndarray) -> np.ndarray:
        """How many bytes of each line are in a table."""
        return sums(table[self.words.data], np.append(self.lines.start, len(self.words.data)))


def measure(texts: list[bytes]) -> Measures:
    """Find the words and lines of each text, and what repeats within it."""
    words = words_of(texts)
    return Measures(words, lines_of(words), repeated_words(words))
