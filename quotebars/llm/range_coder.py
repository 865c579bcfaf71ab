"""Adaptive range coding of token ids, many blocks side by side.

For each id the model knows what followed the same two ids before (order 2),
what followed the last id (order 1), and how often each id came (order 0).
How likely the first two are right is counted by how often each of them was
right in a row and by what held for the id before.  The coder works on one id
of every block at a time, in numpy, and all blocks teach one model: they are
read together.
"""

from __future__ import annotations

import zlib

import numpy as np

#: Ids of a block at most.
BLOCK = 256
#: Ids must be smaller than this.
LIMIT = 1 << 17

_U12, _U16, _U17, _U32 = (np.uint64(k) for k in (12, 16, 17, 32))
_LOW = np.uint64((1 << 32) - 1)
_PAIRS = 17
#: Shares are counts of these wholes: for what an id was, and for the ids that no guess told.
_KINDS, _IDS = 1 << 12, 1 << 16
#: Places after those of the ids: an id without a share of its own, and one that a guess told.
_RARE, _TOLD = LIMIT, LIMIT + 1
#: The model shares out anew at the first steps, at each power of two, and each time so many steps are done.
_REBUILD = 64


class _Model:
    """What the blocks of ``n`` lanes have taught so far."""

    def __init__(self, n: int) -> None:
        # the id that came last after a context, and in its two lowest bits how often it was right in a row
        self.next1, self.next2 = np.zeros(LIMIT, np.int32), np.zeros(1 << _PAIRS, np.int32)
        self.last, self.before, self.held = (np.zeros(n, np.int64) for _ in range(3))
        # what ids were, in each of 48 situations: told by no guess, by order 1, by order 2
        self.kinds, self.seen = np.tile([8, 1, 1], (48, 1)), np.zeros(LIMIT, np.int64)
        self.steps, self.recent_kinds, self.recent_ids = 0, [], []
        self._share_out()

    def _share_out(self) -> None:
        """Give every kind and every id its share by what was seen so far."""
        if self.recent_ids:
            self.kinds += np.bincount(np.concatenate(self.recent_kinds), minlength=self.kinds.size).reshape(-1, 3)
            self.seen += np.bincount(np.concatenate(self.recent_ids), minlength=_TOLD + 1)[:LIMIT]
            self.recent_kinds, self.recent_ids = [], []
        share = self.kinds * (_KINDS - 48) // self.kinds.sum(1, keepdims=True) + 16
        share[:, 0] += _KINDS - share.sum(1)
        # from 0 on: order 2, order 1, no guess
        self.below2, self.below1 = share[:, 2].astype(np.uint64), (share[:, 2] + share[:, 1]).astype(np.uint64)
        self.kind_start = np.stack([self.below1, self.below2, np.zeros(48, np.uint64)], 1).reshape(-1)
        self.kind_share = share.astype(np.uint64).reshape(-1)

        known = np.flatnonzero(self.seen)
        counts, share = self.seen[known], np.zeros(_TOLD + 1, np.int64)
        if len(known):
            # ids not seen yet are about as likely as those seen once
            total, new = int(counts.sum()), int((counts == 1).sum())
            room = _IDS - min(max(_IDS * new // total, 16), _IDS // 2)
            least = int(len(known) <= _IDS // 4)
            share[known] = counts * (room - least * len(known)) // total + least
        share[_RARE] = _IDS - share.sum()
        used = np.append(known, _RARE)
        start = np.zeros(_TOLD + 1, np.int64)
        start[used] = np.cumsum(share[used]) - share[used]
        self.id_at = np.repeat(used, share[used])
        share[_TOLD] = _IDS
        self.id_start, self.id_share = start.view(np.uint64), share.view(np.uint64)

    def predict(self) -> None:
        """Set the guesses of both orders and the situation of each block."""
        if self.steps and (self.steps & (self.steps - 1) == 0 or self.steps % _REBUILD == 0):
            self._share_out()
        self.at2 = (self.last * 0x9E3779B1 + self.before * 0x85EBCA77 >> 15) & (1 << _PAIRS) - 1
        self.after1, self.after2 = self.next1.take(self.last), self.next2.take(self.at2)
        self.guess1, self.guess2 = self.after1 >> 2, self.after2 >> 2
        self.situation = self.held + ((self.after2 & 3) << 2 | self.after1 & 3)

    def update(self, ids: np.ndarray, kind: np.ndarray, kind_at: np.ndarray) -> None:
        """Learn the ids that came."""
        moved = ids.astype(np.int32) << 2
        self.next2[self.at2] = np.where(self.guess2 == ids, np.minimum(self.after2 + 1, moved | 3), moved)
        self.next1[self.last] = np.where(self.guess1 == ids, np.minimum(self.after1 + 1, moved | 3), moved)
        self.before, self.last, self.held = self.last, ids, kind << 4
        self.recent_kinds.append(kind_at)
        self.recent_ids.append(np.where(kind == 0, ids, _TOLD))
        self.steps += 1


class _Writer:
    """The intervals of ``n`` blocks and the words that are settled."""

    def __init__(self, n: int, most: int) -> None:
        self.low, self.span = np.zeros(n, np.uint64), np.full(n, 2**64 - 1, np.uint64)
        self.out, self.used = np.zeros((n, most), np.uint32), np.zeros(n, np.int64)

    def add(self, lanes: np.ndarray | slice, more: np.ndarray, span: np.ndarray) -> None:
        """Move the intervals of some blocks up by ``more``, cut them to ``span`` and write what is settled."""
        low = self.low[lanes] + more
        over = np.flatnonzero(low < more)
        if len(over):
            over = over if isinstance(lanes, slice) else lanes[over]
            at = self.used[over] - 1
            while len(over):  # carry into the words before
                self.out[over, at] += np.uint32(1)
                again = self.out[over, at] == 0
                over, at = over[again], at[again] - 1
        self.low[lanes], self.span[lanes] = low, span
        some = np.flatnonzero(span <= _LOW)
        some = some if isinstance(lanes, slice) else lanes[some]
        ready, used = self.low[some], self.used[some]
        self.out[some, used] = ready >> _U32
        self.used[some] = used + 1
        self.low[some] = ready << _U32
        self.span[some] <<= _U32


def encode(ids: np.ndarray) -> tuple[int, np.ndarray, np.ndarray, np.ndarray]:
    """``(ids of a block, words of each block, CRC-32 of all ids, words)`` for some token ids."""
    if len(ids) and int(ids.max()) >= LIMIT:
        raise ValueError(f"token ids must be smaller than {LIMIT}")
    lanes = -(-len(ids) // BLOCK)
    if not lanes:
        return 0, np.zeros(0, np.int32), np.zeros(0, np.uint32), np.zeros(0, np.uint32)
    width = -(-len(ids) // lanes)
    table = np.zeros(lanes * width, np.int64)
    table[: len(ids)] = ids
    model, to, every = _Model(lanes), _Writer(lanes, 2 * width + 2), slice(None)
    for now in np.ascontiguousarray(table.reshape(lanes, width).T):
        model.predict()
        kind = np.where(model.guess2 == now, 2, model.guess1 == now)
        kind_at = model.situation * 3 + kind
        place = np.where(kind == 0, now, _TOLD)
        place[model.id_share.take(place) == 0] = _RARE
        part = to.span >> _U12
        more = part * model.kind_start.take(kind_at)
        part = part * model.kind_share.take(kind_at) >> _U16
        to.add(every, more + part * model.id_start.take(place), part * model.id_share.take(place))
        rare = np.flatnonzero(place == _RARE)
        if len(rare):
            part = to.span[rare] >> _U17
            to.add(rare, part * now[rare].view(np.uint64), part)
        model.update(now, kind, kind_at)
    blocks = np.arange(lanes)
    to.out[blocks, to.used], to.out[blocks, to.used + 1] = to.low >> _U32, to.low & _LOW
    sizes = to.used + 2
    checks = np.array([zlib.crc32(ids.astype("<u4").tobytes())], np.uint32)
    return width, sizes.astype(np.int32), checks, to.out[np.arange(to.out.shape[1]) < sizes[:, None]]


def decode(n: int, width: int, sizes: np.ndarray, checks: np.ndarray, words: np.ndarray) -> np.ndarray:
    """The ``n`` ids that :func:`encode` was given; ``ValueError`` if they do not fit their checksum."""
    lanes = len(sizes)
    if not lanes:
        return np.zeros(0, np.uint32)
    words = words.astype(np.uint64)
    at = np.append(0, np.cumsum(sizes, dtype=np.int64)[:-1])
    model, span = _Model(lanes), np.full(lanes, 2**64 - 1, np.uint64)
    code = words[at] << _U32 | words[at + 1]  # counted from the lower end of the interval
    at += 2

    def refill(some: np.ndarray) -> None:
        place = at[some]
        code[some] = code[some] << _U32 | words.take(place, mode="clip")
        at[some] = place + 1
        span[some] <<= _U32

    table = np.zeros((width, lanes), np.int64)
    for row in table:
        model.predict()
        part = span >> _U12
        value = code // part
        kind = (value < model.below1.take(model.situation)).astype(np.int64) + (value < model.below2.take(model.situation))
        kind_at = model.situation * 3 + kind
        code -= part * model.kind_start.take(kind_at)
        part = part * model.kind_share.take(kind_at) >> _U16
        # values beyond the last id come only from damaged words
        place = np.where(kind == 0, model.id_at.take((code // part).view(np.int64), mode="clip"), _TOLD)
        code -= part * model.id_start.take(place)
        np.multiply(part, model.id_share.take(place), out=span)
        refill(np.flatnonzero(span <= _LOW))
        row[:] = np.where(kind == 0, place, np.where(kind == 2, model.guess2, model.guess1))
        rare = np.flatnonzero(place == _RARE)
        if len(rare):
            part = span[rare] >> _U17
            found = np.minimum(code[rare] // part, np.uint64(LIMIT - 1))
            code[rare] -= part * found
            span[rare] = part
            row[rare] = found
            refill(rare[part <= _LOW])
        model.update(row, kind, kind_at)
    ids = np.ascontiguousarray(table.T).reshape(-1)[:n].astype("<u4")
    if zlib.crc32(ids.tobytes()) != checks[0]:
        raise ValueError("the words are damaged: their ids do not fit the checksum")
    return ids
