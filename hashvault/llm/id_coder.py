"""A range coder for token ids with adaptive context mixing.

Ids are coded in blocks. Each block starts from an empty model, carries a checksum of its
ids and can be read without the others. Many blocks are coded side by side: every numpy
operation handles the next id of all of them.

For every id the model asks two contexts, the last two ids and the last one, which id
followed them before. Both candidates share the probability range by how often candidates
of their kind have been right in this block. What is left goes to the order-0 model, which
knows how often ids of each group of 256 have occurred.
"""

from __future__ import annotations

import struct
import zlib

import numpy as np

BLOCK_IDS = 4096
LANES = 1024

_MAGIC = b"IDRC"
_HEADER = struct.Struct("<4sII")
_SLOTS = 2048
_LEVELS = 16
_ONE = 1 << 16
_REBUILD = 64
_U = np.uint64
_TOP, _BOTTOM = _U(1 << 48), _U(1 << 32)


class _Model:
    """What each lane (block) has learned so far."""

    def __init__(self, lanes: int, groups: int):
        self.lane = np.arange(lanes)
        self.last, self.before = np.zeros(lanes, np.int64), np.zeros(lanes, np.int64)
        # For the orders 2 and 1: the id that followed a context, times _LEVELS, plus how
        # sure that is.
        self.follower = np.zeros(2 * lanes * _SLOTS, np.int32)
        self.slots = self.lane * _SLOTS + np.array([[0], [lanes * _SLOTS]])
        start = (np.arange(_LEVELS) + 0.5) / (_LEVELS + 1) * _ONE
        self.right = np.tile(start.astype(np.int32), 2 * lanes)
        self.kinds = self.lane * _LEVELS + np.array([[0], [lanes * _LEVELS]])
        self.counts = np.ones((lanes, groups), np.int64)
        self.steps = 0
        self._sum_up()

    def _sum_up(self) -> None:
        self.counts[self.counts.sum(axis=1) > _ONE // 2] //= 2
        np.maximum(self.counts, 1, out=self.counts)
        self.below = np.zeros((len(self.counts), self.counts.shape[1] + 1), np.int64)
        np.cumsum(self.counts, axis=1, out=self.below[:, 1:])
        # All lanes' sums in one rising row, for searches.
        self.rising = (self.below + np.arange(len(self.below))[:, None] * 2 * _ONE).ravel()

    def group_at(self, lanes: np.ndarray, at: np.ndarray) -> np.ndarray:
        """The group of ids whose part of the order-0 range holds `at`."""
        return np.searchsorted(self.rising, at + lanes * 2 * _ONE, side="right") - 1 - lanes * self.below.shape[1]

    def predict(self) -> None:
        """Sets both candidates and the shares (out of _ONE) of the probability range."""
        context = np.stack([(self.last * 0x9E3779B1) ^ (self.before * 0x85EBCA77), self.last * 0x27D4EB2F])
        self.at = self.slots + ((context >> 9) & (_SLOTS - 1))
        self.found = self.follower[self.at]
        self.candidates = self.found // _LEVELS
        self.kind = self.kinds + (self.found & (_LEVELS - 1))
        self.share = self.right[self.kind]
        two, one = self.share
        agree = self.candidates[0] == self.candidates[1]
        either = (_ONE - two) * one.astype(np.int64) >> 16
        self.share_two = np.minimum(np.maximum(two + either * agree, 32), _ONE - 1024)
        self.share_one = np.minimum(np.maximum(either, 32), _ONE - self.share_two - 512) * ~agree

    def learn(self, ids: np.ndarray, rest: np.ndarray) -> None:
        """Takes in each lane's next id; rest: the lanes whose id no candidate named."""
        hit = self.candidates == ids
        self.right[self.kind] = self.share + ((hit * np.int32(_ONE - 1) - self.share) >> 5)
        level = self.found & (_LEVELS - 1)
        kept = np.where(level > 1, self.candidates, ids) * _LEVELS + (level >> 1)
        self.follower[self.at] = np.where(hit, self.found + (level < _LEVELS - 1), kept)
        self.counts[rest, ids[rest] >> 8] += 24
        self.before, self.last = self.last, ids.astype(np.int64)
        self.steps += 1
        if self.steps % _REBUILD == 0:
            self._sum_up()

    def keep(self, lanes: int) -> None:
        """Drops the lanes after the first `lanes`: their blocks are done."""
        self.lane, self.last, self.before = self.lane[:lanes], self.last[:lanes], self.before[:lanes]
        self.slots, self.kinds = self.slots[:, :lanes], self.kinds[:, :lanes]


class _Coder:
    """The range of every lane; 16 bits leave it (or enter the code) at a time."""

    def __init__(self, lanes: int):
        self.low, self.range = np.zeros(lanes, _U), np.full(lanes, ~_U(0), _U)

    def narrow(self, lanes: np.ndarray, start: np.ndarray, size: np.ndarray, total: np.ndarray | int) -> None:
        part = self.range[lanes] // np.asarray(total).astype(_U)
        self.low[lanes] += start.astype(_U) * part
        self.range[lanes] = size.astype(_U) * part

    def settled(self, lanes: np.ndarray) -> np.ndarray:
        """Lanes whose leading 16 bits are fixed, or whose range is cut down to fix them."""
        low, span = self.low[lanes], self.range[lanes]
        fixed = (low ^ (low + span)) < _TOP
        short = ~fixed & (span < _BOTTOM)
        if short.any():
            self.range[lanes[short]] = (~low[short] + _U(1)) & (_BOTTOM - _U(1))
        return lanes[fixed | short]

    def shift(self, lanes: np.ndarray) -> None:
        self.low[lanes] <<= _U(16)
        self.range[lanes] <<= _U(16)


class _Writer(_Coder):
    def __init__(self, lanes: int, longest: int):
        super().__init__(lanes)
        self.out = np.zeros((lanes, 3 * longest + 8), np.uint16)
        self.used = np.zeros(lanes, np.int64)

    def put(self, lanes: np.ndarray, start: np.ndarray, size: np.ndarray, total: np.ndarray | int) -> None:
        self.narrow(lanes, start, size, total)
        while len(lanes := self.settled(lanes)):
            self._emit(lanes)

    def _emit(self, lanes: np.ndarray) -> None:
        self.out[lanes, self.used[lanes]] = self.low[lanes] >> _U(48)
        self.used[lanes] += 1
        self.shift(lanes)

    def finish(self) -> list[bytes]:
        for _ in range(4):
            self._emit(np.arange(len(self.low)))
        return [row[:used].astype("<u2").tobytes() for row, used in zip(self.out, self.used)]


class _Reader(_Coder):
    def __init__(self, codes: list[bytes]):
        super().__init__(len(codes))
        sizes = np.array([len(c) // 2 for c in codes])
        self.data = np.frombuffer(b"".join(codes) + bytes(64), "<u2").astype(_U)
        self.next = np.cumsum(sizes) - sizes
        self.code = np.zeros(len(codes), _U)
        for _ in range(4):
            self._take(np.arange(len(codes)))

    def _take(self, lanes: np.ndarray) -> None:
        self.code[lanes] = (self.code[lanes] << _U(16)) | self.data[np.minimum(self.next[lanes], len(self.data) - 1)]
        self.next[lanes] += 1

    def value(self, lanes: np.ndarray, total: np.ndarray | int) -> np.ndarray:
        total = np.asarray(total).astype(_U)
        found = (self.code[lanes] - self.low[lanes]) // (self.range[lanes] // total)
        return np.minimum(found, total - _U(1)).astype(np.int64)

    def used(self, lanes: np.ndarray, start: np.ndarray, size: np.ndarray, total: np.ndarray | int) -> None:
        self.narrow(lanes, start, size, total)
        while len(lanes := self.settled(lanes)):
            self._take(lanes)
            self.shift(lanes)


def _group_range(model: _Model, lanes: np.ndarray, group: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    start = model.below[lanes, group]
    return start, model.below[lanes, group + 1] - start, model.below[lanes, -1]


def _encode_lanes(ids: np.ndarray, sizes: np.ndarray, groups: int) -> list[bytes]:
    """ids: (longest block, lanes), with the blocks in order of falling size."""
    model, writer = _Model(len(sizes), groups), _Writer(len(sizes), len(ids))
    for step, now in enumerate(ids):
        active = int(np.searchsorted(-sizes, -step))
        if active < len(model.lane):
            model.keep(active)
        now = now[:active]
        model.predict()
        two, one = now == model.candidates[0], now == model.candidates[1]
        start = np.where(two, 0, np.where(one, model.share_two, model.share_two + model.share_one))
        size = np.where(two, model.share_two, np.where(one, model.share_one, _ONE - model.share_two - model.share_one))
        writer.put(model.lane, start, size, _ONE)
        rest = np.flatnonzero(~(two | one))
        writer.put(rest, *_group_range(model, rest, now[rest] >> 8))
        writer.put(rest, now[rest] & 255, np.ones(len(rest), np.int64), 256)
        model.learn(now, rest)
    return writer.finish()


def _decode_lanes(codes: list[bytes], sizes: np.ndarray, groups: int) -> np.ndarray:
    model, reader = _Model(len(sizes), groups), _Reader(codes)
    out = np.zeros((int(sizes.max()), len(sizes)), np.int32)
    for step in range(len(out)):
        active = int(np.searchsorted(-sizes, -step))
        if active < len(model.lane):
            model.keep(active)
        model.predict()
        at = reader.value(model.lane, _ONE)
        both = model.share_two + model.share_one
        two, one = at < model.share_two, (at >= model.share_two) & (at < both)
        start = np.where(two, 0, np.where(one, model.share_two, both))
        size = np.where(two, model.share_two, np.where(one, model.share_one, _ONE - both))
        reader.used(model.lane, start, size, _ONE)
        now = np.where(two, model.candidates[0], model.candidates[1])
        rest = np.flatnonzero(~(two | one))
        if len(rest):
            at = reader.value(rest, model.below[rest, -1])
            low = model.group_at(rest, at)
            reader.used(rest, *_group_range(model, rest, low))
            last = reader.value(rest, 256)
            reader.used(rest, last, np.ones(len(rest), np.int64), 256)
            now[rest] = (low << 8) | last
        model.learn(now, rest)
        out[step, :active] = now
    return out


def encode(ids: np.ndarray, vocabulary: int = 1 << 16) -> bytes:
    """The ids (0 up to `vocabulary`) as one file section: a header, a table with size, code
    length and checksum of every block, and the blocks' codes. No more than LANES blocks
    are held at once."""
    ids = np.ascontiguousarray(ids, "<u4")
    size = int(np.clip(-(-len(ids) // LANES), 256, BLOCK_IDS))
    blocks = [ids[i : i + size] for i in range(0, len(ids), size)]
    codes: list[bytes] = []
    for i in range(0, len(blocks), LANES):
        own = blocks[i : i + LANES]
        grid = np.zeros((len(own), len(own[0])), np.int32)
        for row, block in zip(grid, own):
            row[: len(block)] = block
        codes += _encode_lanes(np.ascontiguousarray(grid.T), np.array([len(b) for b in own]), -(-vocabulary // 256))
    table = np.array([(len(b), len(c), zlib.crc32(b)) for b, c in zip(blocks, codes)], "<u4")
    return _HEADER.pack(_MAGIC, vocabulary, len(blocks)) + table.tobytes() + b"".join(codes)


def decode(section: bytes) -> np.ndarray:
    """The ids of a section. Raises ValueError if a block doesn't match its checksum."""
    magic, vocabulary, count = _HEADER.unpack_from(section)
    if magic != _MAGIC:
        raise ValueError("not a section of coded ids")
    table = np.frombuffer(section, "<u4", 3 * count, _HEADER.size).reshape(-1, 3)
    ends = _HEADER.size + table.nbytes + np.cumsum(table[:, 1].astype(np.int64))
    codes = [section[end - size : end] for end, size in zip(ends.tolist(), table[:, 1].tolist())]
    found: list[np.ndarray] = []
    for i in range(0, count, LANES):
        sizes = table[i : i + LANES, 0].astype(np.int64)
        lanes = np.ascontiguousarray(_decode_lanes(codes[i : i + LANES], sizes, -(-vocabulary // 256)).T).astype("<u4")
        found += [row[:size] for row, size in zip(lanes, sizes)]
    for number, (block, check) in enumerate(zip(found, table[:, 2])):
        if zlib.crc32(np.ascontiguousarray(block)) != check:
            raise ValueError(f"block {number} is damaged: its checksum differs")
    return np.concatenate(found) if found else np.zeros(0, "<u4")
