"""Split texts as byte-level BPE tokenizers do before merging, many texts at a time."""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np

from isobar.llm.text import Hasher

OTHER, LETTER, NUMBER, SPACE = range(4)
_PATTERNS = {LETTER: r"\P{L}+", NUMBER: r"\P{N}+", SPACE: r"\S+"}
_CUT = re.compile(r"(?<=\w)(?= )")


def character_classes() -> np.ndarray:
    """The class of every code point, as the pattern engine of the tokenizers library sees it."""
    from tokenizers import Regex
    from tokenizers.pre_tokenizers import Split

    classes = np.full(0x110000, OTHER, np.uint8)
    splits = {kind: Split(Regex(others), "removed") for kind, others in _PATTERNS.items()}
    for first in range(0, 0x110000, 0x800):
        if first == 0xD800:
            continue
        text = np.arange(first, first + 0x800, dtype=np.uint32).tobytes().decode("utf-32-le")
        for kind, split in splits.items():
            for _, (start, end) in split.pre_tokenize_str(text):
                classes[first + start : first + end] = kind
    return classes


def blocks(texts: list[str], limit: int = 1 << 19) -> Iterator[tuple[list[str], list[int]]]:
    """Group ``texts`` into blocks of about ``limit`` characters, each with the number of every part's text.

    A longer text is cut before a space that follows a word, where a token starts in any case,
    so memory stays bounded for any length of text that has spaces.
    """
    parts, of, size = [], [], 0
    for i, text in enumerate(texts):
        start = 0
        while start < len(text):
            end = len(text)
            if end - start > limit:
                cut = _CUT.search(text, start + limit)
                end = cut.start() if cut else end
            parts.append(text[start:end])
            of.append(i)
            size += end - start
            start = end
            if size >= limit:
                yield parts, of
                parts, of, size = [], [], 0
    if parts:
        yield parts, of


class Characters:
    """The code points of several texts end to end."""

    def __init__(self, texts: list[str]):
        self.text = "".join(texts)
        self.points = np.frombuffer(self.text.encode("utf-32-le"), np.uint32)
        self.first = np.cumsum([0, *map(len, texts)])
        self.hasher = Hasher(self.points)

    def hashes(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """A 64-bit hash other than 0 of every part from ``starts`` to before ``ends``."""
        return np.maximum(self.hasher(starts, ends), np.uint64(1))


def pretokens(chars: Characters, classes: np.ndarray) -> np.ndarray:
    """Where a token starts in ``chars``, in order.

    Tokens are the common English contractions (``'s 't 're 've 'm 'll 'd``), runs of letters,
    of numbers and of other visible characters, each with one space before it, and runs of
    white space, whose last character stands alone or leads the next token.
    """
    points, kind = chars.points, classes[chars.points]
    n = len(points)
    if not n:
        return np.empty(0, np.int64)
    space, blank = kind == SPACE, points == 0x20
    edge = np.zeros(n + 1, bool)
    edge[chars.first] = True
    start = edge[:-1].copy()
    start[1:] |= np.where(space[1:], ~space[:-1], (kind[1:] != kind[:-1]) & ~blank[:-1])
    start[:-1] |= space[:-1] & ~space[1:] & ~edge[1:-1]

    quotes = np.flatnonzero((points == 0x27) & start)
    after = np.zeros((2, len(quotes)), np.uint32)
    for k in (1, 2):
        inside = quotes + k < chars.first[np.searchsorted(chars.first, quotes, "right")]
        after[k - 1, inside] = points[quotes[inside] + k]
    one = np.isin(after[0], [ord(c) for c in "stmd"])
    two = np.any([(after[0] == ord(a)) & (after[1] == ord(b)) for a, b in ("re", "ve", "ll")], axis=0)
    start[quotes[one | two] + 1] = False
    for which, length in ((one, 2), (two, 3)):
        behind = quotes[which] + length
        start[behind[behind < n]] = True
    return np.flatnonzero(start)
