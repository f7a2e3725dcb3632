"""Adaptive range coding of token ids in independent blocks.

Three predictions are mixed: the id that last followed the two ids before
(order 2), the one that last followed the id before (order 1), and how often ids
of similar size have occurred (order 0).  The first two get weight by how often
they were right so far.  The mixture is the distribution of the range coder.

Every block starts from an empty model and has its own checksum, so a damaged
one does not affect others, and many are coded side by side: step i handles the
i-th id of all blocks as one array operation.
"""

from __future__ import annotations

import zlib

import numpy as np

BLOCK_IDS = 2048
MOST_ID = 65_534
_NONE = 65_535  # marks a context not met yet
_DIGIT, _TAIL = np.uint64(20), np.uint64(40)  # the coder's window has three digits of 20 bits
_TAIL_MASK, _TAIL_RANGE = np.uint64((1 << 40) - 1), np.uint64(1 << 40)
_UNIT = 14  # an occurrence in order 0 weighs 2 ** _UNIT, shared by the ids of its bin

# Bins of ids for order 0: two for each power of two.
_IDS = np.arange(_NONE + 1)
_LOG = np.maximum(np.log2(_IDS + 1).astype(np.int64), 0)
_BIN = 2 * _LOG + ((_IDS + 1) * 2 >> _LOG) - 2
_BIN[_IDS == 0], _BIN[_IDS == _NONE] = 0, _BIN[_NONE - 1]
_BINS = int(_BIN.max()) + 1
_FIRST = np.searchsorted(_BIN, np.arange(_BINS))
_WIDTH_LOG = np.maximum(np.arange(_BINS) // 2 - 1, 0)
_ODDS = np.minimum(16 * 256, (256 * np.arange(256) / (256.5 - np.arange(256)))).astype(np.int64)


class _Model:
    """The state of all blocks' predictions."""

    def __init__(self, blocks: int):
        self.rows = np.arange(blocks)
        self.below = np.tile(np.arange(_BINS + 1, dtype=np.int32), (blocks, 1))  # occurrences in lower bins
        self.next1 = np.full((blocks, 1 << 9), _NONE, np.int32)
        self.next2 = np.full((blocks, 1 << 11), _NONE, np.int32)
        self.right = np.full((2, blocks), 1 << 14, np.int64)  # share of right predictions, in 2 ** -16
        self.last, self.before = np.zeros(blocks, np.int64), np.zeros(blocks, np.int64)
        self.higher = np.arange(_BINS + 1)[None, :]

    def predict(self, n: int) -> None:
        """Prepare the mixture for the next id of the first ``n`` blocks."""
        self.n, rows = n, self.rows[:n]
        last, before = self.last[:n], self.before[:n]
        self.at1 = last * 40503 >> 5 & 511
        self.at2 = (last * 40503 ^ before * 30011) >> 4 & 2047
        self.guess = np.stack([self.next1[rows, self.at1], self.next2[rows, self.at2]]).astype(np.int64)
        self.all0 = self.below[:n, -1].astype(np.int64) << _UNIT
        odds = _ODDS[self.right[:, :n] >> 8] * (self.guess != _NONE)
        self.weight = (self.all0 >> 8) * odds
        self.total = self.all0 + self.weight[0] + self.weight[1]

    def _order0(self, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Begin and size of the ids' intervals in order 0."""
        rows, bins = self.rows[: self.n], _BIN[ids]
        low = self.below[rows, bins].astype(np.int64)
        size = (self.below[rows, bins + 1] - low) << (_UNIT - _WIDTH_LOG[bins])
        return (low << _UNIT) + (ids - _FIRST[bins]) * size, size

    def interval(self, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        low, size = self._order0(ids)
        for guess, weight in zip(self.guess, self.weight, strict=True):
            low = low + weight * (guess < ids)
            size = size + weight * (guess == ids)
        return low, size

    def find(self, point: np.ndarray) -> np.ndarray:
        """The ids whose intervals hold the points."""
        swap = self.guess[0] > self.guess[1]
        a, b = np.where(swap, self.guess[::-1], self.guess)
        wa, wb = np.where(swap, self.weight[::-1], self.weight)
        low, size = self._order0(a)
        is_a = (point >= low) & (point < low + size + wa)
        point = np.where(point >= low + size + wa, point - wa, point)
        low, size = self._order0(b)
        is_b = (point >= low) & (point < low + size + wb) & ~is_a
        point = np.where(point >= low + size + wb, point - wb, point)
        point = np.where(is_a | is_b, 0, point)
        bins = (self.below[: self.n] <= (point >> _UNIT)[:, None]).sum(axis=1) - 1
        low = self.below[self.rows[: self.n], bins].astype(np.int64)
        size = (self.below[self.rows[: self.n], bins + 1] - low) << (_UNIT - _WIDTH_LOG[bins])
        ids = _FIRST[bins] + (point - (low << _UNIT)) // size
        return np.where(is_a, a, np.where(is_b, b, ids))

    def learn(self, ids: np.ndarray) -> None:
        n, rows = self.n, self.rows[: self.n]
        hit = self.guess == ids
        known = self.guess != _NONE
        self.right[:, :n] += np.where(known, ((hit * 65_535) - self.right[:, :n]) >> 4, 0)
        self.below[:n] += self.higher > _BIN[ids][:, None]
        self.next1[rows, self.at1] = ids
        self.next2[rows, self.at2] = ids
        self.before[:n] = self.last[:n]
        self.last[:n] = ids


def _steps(count: int) -> tuple[int, list[int]]:
    """The number of blocks, and for each step how many have an id there; only the last may be short."""
    blocks = -(-count // BLOCK_IDS)
    short = count - (blocks - 1) * BLOCK_IDS
    return blocks, [blocks if i < short else blocks - 1 for i in range(BLOCK_IDS if blocks > 1 else count)]


def encode(ids: np.ndarray) -> tuple[bytes, list[int], list[int]]:
    """Coded ids: the bytes of all blocks, each block's length in bytes, and its checksum."""
    if not len(ids):
        return b"", [], []
    if int(ids.max()) > MOST_ID:
        raise ValueError(f"ids above {MOST_ID} are not supported")
    blocks, steps = _steps(len(ids))
    grid = np.zeros((blocks, BLOCK_IDS), np.int64)
    grid.ravel()[: len(ids)] = ids
    grid = np.ascontiguousarray(grid.T)
    model = _Model(blocks)
    low, size = np.zeros(blocks, np.uint64), np.full(blocks, 1 << 60, np.uint64)
    digits = np.zeros((blocks, 2 * BLOCK_IDS + 4), np.uint32)
    used = np.zeros(blocks, np.int64)

    def put(at: np.ndarray) -> None:
        digits[at, used[at]] = low[at] >> _TAIL  # 20 bits, and one more to carry
        used[at] += 1
        low[at] = (low[at] & _TAIL_MASK) << _DIGIT

    for i, n in enumerate(steps):
        model.predict(n)
        begin, width = model.interval(grid[i, :n])
        unit = size[:n] // model.total.astype(np.uint64)
        low[:n] += unit * begin.astype(np.uint64)
        size[:n] = unit * width.astype(np.uint64)
        while len(at := np.flatnonzero(size[:n] < _TAIL_RANGE)):
            put(at)
            size[at] <<= _DIGIT
        model.learn(grid[i, :n])
    for _ in range(3):
        put(model.rows)
    carry = np.zeros(blocks, np.uint32)
    for i in range(int(used.max()) - 1, -1, -1):
        digits[:, i] += carry
        carry = digits[:, i] >> np.uint32(20)
        digits[:, i] &= np.uint32((1 << 20) - 1)
    parts = []
    for row, n in zip(digits, used, strict=True):
        pairs = row[: n + n % 2].astype(np.uint64).reshape(-1, 2)  # two digits make five bytes
        parts.append((pairs[:, 0] << _DIGIT | pairs[:, 1]).astype(">u8").view(np.uint8).reshape(-1, 8)[:, 3:].tobytes())
    sums = [zlib.crc32(ids[i : i + BLOCK_IDS].astype("<u4").tobytes()) for i in range(0, len(ids), BLOCK_IDS)]
    return b"".join(parts), [len(p) for p in parts], sums


def decode(data: bytes, lengths: list[int], sums: list[int], count: int) -> np.ndarray:
    """The ``count`` ids coded in ``data``; raises ValueError if a block is damaged."""
    if not count:
        return np.zeros(0, np.uint32)
    blocks, steps = _steps(count)
    digits = np.zeros((blocks, max(lengths) // 5 * 2 + 4), np.uint64)
    at = 0
    for row, n in zip(digits, lengths, strict=True):
        part = np.zeros((n // 5, 8), np.uint8)
        part[:, 3:] = np.frombuffer(data, np.uint8, n, at).reshape(-1, 5)
        pairs = part.view(">u8").ravel().astype(np.uint64)
        row[: 2 * len(pairs) : 2], row[1 : 2 * len(pairs) : 2] = pairs >> _DIGIT, pairs & np.uint64((1 << 20) - 1)
        at += n
    model = _Model(blocks)
    code = digits[:, 0] << _TAIL | digits[:, 1] << _DIGIT | digits[:, 2]
    size, used = np.full(blocks, 1 << 60, np.uint64), np.full(blocks, 3)
    grid = np.zeros((BLOCK_IDS, blocks), np.uint32)
    last = digits.shape[1] - 1
    for i, n in enumerate(steps):
        model.predict(n)
        unit = size[:n] // model.total.astype(np.uint64)
        point = np.minimum((code[:n] // unit).astype(np.int64), model.total - 1)
        ids = np.minimum(model.find(point), _NONE)
        begin, width = model.interval(ids)
        code[:n] -= unit * begin.astype(np.uint64)
        size[:n] = np.maximum(unit * width.astype(np.uint64), np.uint64(1))
        while len(low := np.flatnonzero(size[:n] < _TAIL_RANGE)):
            code[low] = code[low] << _DIGIT | digits[low, np.minimum(used[low], last)]
            used[low] += 1
            size[low] <<= _DIGIT
        model.learn(ids)
        grid[i, :n] = ids
    ids = np.ascontiguousarray(grid.T).ravel()[:count]
    for i, expected in enumerate(sums):
        if zlib.crc32(ids[i * BLOCK_IDS : (i + 1) * BLOCK_IDS].astype("<u4").tobytes()) != expected:
            raise ValueError(f"block {i} is damaged")
    return ids
