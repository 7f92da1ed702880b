"""Compress token ids by arithmetic coding, with predictions of order 0 to 2 that adapt as they go.

Ids are cut into blocks that start with fresh models, so any block can be decoded alone.
Many blocks are coded side by side as the elements of arrays. For each id, the id that
last followed the same two ids (or else the same one) is the guess; whether it holds is
coded with the mean of two probabilities, one learned from the order-2 and one from the
order-1 record of success. A wrong guess is followed by the id itself: its upper twelve
bits in three parts, with frequencies learned for the parts before, the rest as it is.
"""

from __future__ import annotations

import numpy as np

BLOCK = 4096
LANES = 2048
LIMIT = 1 << 16
"""Ids must be below this."""

_BITS = 14
_ONE = 1 << _BITS
_SLOTS = 1 << 11
_CONTEXTS = 1 + 16 + 256
_LEARNED = (16 * np.arange(1, 17) + (_ONE - 256) * (np.arange(16) >= np.arange(16)[:, None])).astype(np.int16)
_WORD, _LEAST = np.uint64(32), 1 << 30


class _Coder:
    """Arithmetic coders side by side: they write words of 32 bits, or read them if given."""

    def __init__(self, lanes: int, words: np.ndarray | None = None, starts: np.ndarray | None = None):
        self.low, self.range = np.zeros(lanes, np.uint64), np.full(lanes, (1 << 64) - 1, np.uint64)
        self.out: list[tuple[np.ndarray, np.ndarray]] = []
        self.words = words
        if words is not None:
            self.at = starts + 2
            self.value = (words[starts].astype(np.uint64) << _WORD) | words[starts + 1]

    def target(self) -> np.ndarray:
        """Where in the frequencies the next symbols lie."""
        return np.minimum((self.value - self.low) // (self.range >> np.uint64(_BITS)), np.uint64(_ONE - 1)).view(np.int64)

    def code(self, start: np.ndarray, size: np.ndarray) -> None:
        """Narrow each range to its symbol. At most two such steps may follow each other without :meth:`move`."""
        step = self.range >> np.uint64(_BITS)
        self.low += step * start.view(np.uint64)
        self.range = step * size.view(np.uint64)

    def move(self) -> None:
        """Move settled words out or in, so that every range has 30 bits at least."""
        small = np.flatnonzero(self.range < 1 << 32)
        if not len(small):
            return
        low, span = self.low[small], self.range[small]
        open_ = (low ^ (low + span - np.uint64(1))) >> _WORD != 0
        narrow = open_ & (span < _LEAST)
        span = np.where(narrow, np.uint64(_LEAST) - (low & np.uint64(_LEAST - 1)), span)
        ready = np.flatnonzero(~open_ | narrow)
        at, low, span = small[ready], low[ready], span[ready]
        if self.words is None:
            self.out.append((at, (low >> _WORD).astype(np.uint32)))
        else:
            place = self.at[at]
            self.value[at] = (self.value[at] << _WORD) | self.words[place]
            self.at[at] = place + 1
        self.low[at], self.range[at] = low << _WORD, span << _WORD

    def finish(self) -> tuple[np.ndarray, np.ndarray]:
        """All words lane by lane, and the number of words of each."""
        lanes = np.arange(len(self.low))
        for shift in (32, 0):
            self.out.append((lanes, (self.low >> np.uint64(shift)).astype(np.uint32)))
        at, words = (np.concatenate(x) for x in zip(*self.out))
        return words[np.argsort(at, kind="stable")], np.bincount(at, minlength=len(lanes))


class _Record:
    """For each context, the id that last followed it, and how often in a row (up to 3) it did."""

    def __init__(self, lanes: int):
        self.base, self.state = np.arange(lanes) * _SLOTS, np.zeros(lanes * _SLOTS, np.int32)
        self.rows, self.odds = np.arange(lanes) * 4, np.full(lanes * 4, _ONE // 4, np.int64)

    def look(self, context: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        self.slot = self.base + (context & _SLOTS - 1)
        self.seen = self.state.take(self.slot)
        self.place = self.rows + (self.seen & 3)
        self.chance = self.odds.take(self.place)
        return self.seen, self.chance

    def learn(self, ids: np.ndarray, goal: np.ndarray) -> None:
        self.odds[self.place] = self.chance + (goal - self.chance >> 5)
        again = self.seen >> 2 == ids
        self.state[self.slot] = ids << 2 | np.where(again, np.minimum((self.seen & 3) + 1, 3), 1)


def _run(coder: _Coder, ids: np.ndarray, decode: bool) -> None:
    """Code ``ids`` row by row (a row holds the next id of every lane), or fill them in."""
    lanes = ids.shape[1]
    first, second, every = _Record(lanes), _Record(lanes), np.arange(lanes)
    parts = np.tile((np.arange(1, 17) << _BITS - 4).astype(np.int16), (lanes * _CONTEXTS, 1))
    own, flat = every * _CONTEXTS, every * 16
    one = two = np.zeros(lanes, np.int64)
    for row in ids:
        seen1, chance1 = first.look(one * 40503 >> 4)
        seen2, chance2 = second.look(one * 40503 + two * 30011 >> 3)
        guess = np.where(seen2 & 3 > 0, seen2, seen1) >> 2
        odds = np.minimum(np.maximum(chance1 + chance2 >> 1, 32), _ONE - 32)
        hit = coder.target() < odds if decode else row == guess
        coder.code(np.where(hit, 0, odds), np.where(hit, odds, _ONE - odds))
        whole, offset = np.zeros(lanes, np.int64), 0
        for k in range(3):
            context = own + offset + whole
            table = parts.take(context, axis=0)
            part = guess >> 12 - 4 * k & 15 if decode else row >> 12 - 4 * k & 15
            if decode:
                part = np.where(hit, part, (table <= coder.target()[:, None]).sum(1))
            ends = table.ravel().take(flat + part).astype(np.int64)
            start = np.where(part > 0, table.ravel().take(flat + np.maximum(part - 1, 0)), 0).astype(np.int64)
            coder.code(np.where(hit, 0, start), np.where(hit, _ONE, ends - start))
            if k != 1:
                coder.move()
            table += _LEARNED.take(part, axis=0) - table >> 4
            parts[context] = table
            whole, offset = whole << 4 | part, offset * 16 + 1
        last = np.where(hit, guess & 15, coder.target() >> _BITS - 4) if decode else row & 15
        coder.code(np.where(hit, 0, last << _BITS - 4), np.where(hit, _ONE, _ONE >> 4))
        coder.move()
        if decode:
            row[:] = whole << 4 | last
        goal = hit.astype(np.int64) << _BITS
        first.learn(row, goal)
        second.learn(row, goal)
        one, two = row, one


def encode(ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Words of all blocks of ``ids`` end to end, and the number of words of each block."""
    if len(ids) and int(ids.max()) >= LIMIT:
        raise ValueError(f"token ids must be below {LIMIT}")
    blocks = -(-len(ids) // BLOCK)
    padded = np.zeros((blocks, BLOCK), np.int64)
    padded.ravel()[: len(ids)] = ids
    words, sizes = [np.empty(0, np.uint32)], [np.empty(0, np.int64)]
    for at in range(0, blocks, LANES):
        part = np.ascontiguousarray(padded[at : at + LANES, : len(ids)].T)
        coder = _Coder(part.shape[1])
        _run(coder, part, False)
        w, s = coder.finish()
        words.append(w)
        sizes.append(s)
    return np.concatenate(words), np.concatenate(sizes)


def decode(words: np.ndarray, sizes: np.ndarray, n: int) -> np.ndarray:
    """The ``n`` ids that :func:`encode` put into the given blocks."""
    starts = np.cumsum(sizes) - sizes
    words = np.append(words, np.zeros(2, np.uint32))
    out = [np.empty(0, np.int64)]
    for at in range(0, len(sizes), LANES):
        part = np.zeros((min(BLOCK, n), len(starts[at : at + LANES])), np.int64)
        _run(_Coder(part.shape[1], words, starts[at : at + LANES]), part, True)
        out.append(part.T.ravel())
    return np.concatenate(out)[:n]
