"""Context-mixing range coder for token ids, run over many blocks in step.

Three models predict the next id of a block: what followed the last two ids,
what followed the last one, and how often each id was needed when neither guess
was right.  First comes the choice of the model.  Its chances mix what holds for
blocks whose guesses were as often right lately with what holds for blocks with
the same last choices.  The third model then codes the id by its share.  An id
that is new to it is marked as new and stored plainly after the block's code.

All blocks of a batch advance together, one id at a time, so that each step is
a few array operations.  They teach the same models, so what one block has seen
helps all others, and they are decoded together.  The coder is the range variant
of asymmetric numeral systems: ids are coded from last to first and come back
from first to last.
"""

from __future__ import annotations

import zlib

import numpy as np

BLOCK_IDS = 2048
#: Blocks that share their models.
BATCH = 4096
#: The largest id has this many binary digits.
ID_BITS = 32
FIRST, SECOND, SHARE = range(3)
TOTAL_BITS = 12
#: The least share of a choice.
LEAST = 4
#: Contexts of a choice: both guesses' records and whether they agree, and the last three choices.
RECORDS, PASTS = 32, 64
#: How many choices a pair of contexts must have seen to count as much as both contexts by themselves.
TRUST = 16
#: Places for what followed a context.
MOST_SLOTS = 1 << 18
#: Ids that the third model knows at most, and the binary digits of its total.
MOST_KNOWN, SHARE_BITS = 1 << 18, 20
#: Below this, ids are found by a table instead of a search.
TABLE_IDS = 1 << 22
HEADER = np.dtype([("size", "<u4"), ("checksum", "<u4"), ("state", "<u8"), ("words", "<u4"), ("fresh", "<u4")])
U = np.uint64
#: Every block's state before its last id is coded; less than this takes in another word.
START = U(1 << 32)
#: What a right guess (last four) or a wrong one adds to its record of 0 to 3.
CHANGE = np.array([0, -1, -1, -1, 1, 1, 1, 0])


class Models:
    """The adaptive models that the blocks of a batch share.

    A slot of ``follow`` holds the id expected after a context, and in its
    lowest two bits how well that id has done.
    """

    def __init__(self, blocks: int, largest: int = TABLE_IDS):
        self.slots = min(MOST_SLOTS, 1 << (blocks * BLOCK_IDS).bit_length())
        self.follow = np.zeros(2 * self.slots, np.int64)
        self.at = np.zeros((2, blocks), np.int64)
        self.at[1] = self.slots
        self.last, self.past = np.zeros((2, blocks), np.int64)
        self.seen = np.zeros((RECORDS, PASTS, 4), np.int64)
        self.ids, self.counts = np.zeros((2, 0), np.int64)
        self.table = np.zeros(largest + 1, np.int32) if largest < TABLE_IDS else None
        self.choices: list[np.ndarray] = []
        self.needed: list[np.ndarray] = []
        self.step = self.due = 0

    def learn(self) -> None:
        """Bring the chances of choices and the shares of ids up to date."""
        if self.step:
            self.seen += np.bincount(np.concatenate(self.choices), minlength=self.seen.size).reshape(self.seen.shape)
        seen = self.seen[..., :SHARE + 1]
        alone = [(n + 1) / (n + 1).sum(axis=2, keepdims=True) for n in (seen.sum(axis=1, keepdims=True), seen.sum(axis=0, keepdims=True))]
        mixed = (seen + TRUST * (alone[0] + alone[1]) / 2) / (seen.sum(axis=2, keepdims=True) + TRUST)
        bounds = np.zeros(self.seen.shape, np.int64)
        bounds[..., 1:] = np.cumsum(LEAST + (mixed * ((1 << TOTAL_BITS) - 4 * LEAST)).astype(np.int64), axis=2)
        bounds[..., -1] = 1 << TOTAL_BITS
        self.bounds = bounds.ravel().astype(U)

        needed = np.concatenate([self.ids[:0], *self.needed])
        found, counts = np.unique(needed, return_counts=True)
        at = np.searchsorted(self.ids, found)
        new = np.append(self.ids, -1)[at] != found
        self.counts[at[~new]] += counts[~new]
        fresh = int(counts[new].sum())
        self.ids, self.counts = np.insert(self.ids, at[new], found[new]), np.insert(self.counts, at[new], counts[new])
        if len(self.ids) > MOST_KNOWN:
            kept = np.sort(np.argsort(-self.counts, kind="stable")[:MOST_KNOWN])
            self.ids, self.counts = self.ids[kept], self.counts[kept]
        # the first share is that of new ids
        weights = np.append(max(1, int(self.counts.sum()) * fresh // max(1, len(needed))), self.counts)
        self.bits = min(SHARE_BITS, max(int(weights.sum()), 4 * len(weights)).bit_length())
        shares = 1 + weights * ((1 << self.bits) - len(weights)) // weights.sum()
        shares[0] += (1 << self.bits) - shares.sum()
        self.places = np.repeat(np.arange(len(shares), dtype=np.int32), shares)
        self.shares, self.starts = shares.astype(U), (np.cumsum(shares) - shares).astype(U)
        if self.table is not None:
            self.table[:] = 0
            self.table[self.ids] = np.arange(1, len(shares))
        self.choices, self.needed = [], []
        self.due = self.step + max(1, self.step // 4)

    def predict(self) -> np.ndarray:
        """Both guesses of every block; finds the contexts of the choices."""
        if self.step == self.due:
            self.learn()
        self.held = self.follow.take(self.at)
        self.guess, self.sure = self.held >> 2, self.held & 3
        record = (self.sure[0] << 2) + self.sure[1] + ((self.guess[0] == self.guess[1]) << 4)
        self.context = ((record << 6) + self.past) << 2
        return self.guess

    def place_of(self, ids: np.ndarray) -> np.ndarray:
        """Places of ids among the shares; 0 for new ones."""
        if self.table is not None:
            return self.table.take(ids)
        at = np.searchsorted(self.ids, ids)
        return np.where(np.append(self.ids, -1)[at] == ids, at + 1, 0)

    def update(self, choice: np.ndarray, ids: np.ndarray, needed: np.ndarray) -> None:
        """Learn from every block's next id; ``needed`` are those that neither guess gave."""
        self.needed.append(needed)
        self.choices.append(self.context + choice)
        right = self.guess == ids
        # a wrong guess loses trust first and its slot after that
        self.follow[self.at] = np.where(right | (self.sure > 0), self.held + CHANGE.take((right << 2) + self.sure), ids << 2)
        self.past = ((self.past << 2) + choice) & (PASTS - 1)
        self.at[0] = (self.last * 0x9E3779B1 + ids * 0x85EBCA6B >> 15) & (self.slots - 1)
        self.at[1] = self.slots + (ids & (self.slots - 1))
        self.last = ids
        self.step += 1


def _encode(blocks: np.ndarray, sizes: np.ndarray) -> list[bytes]:
    count, steps = len(blocks), int(sizes.max())
    models, new, coded = Models(count, int(blocks.max())), np.zeros((steps, count), bool), []
    for step, ids in enumerate(np.ascontiguousarray(blocks.T[:steps])):
        guess = models.predict()
        choice = np.where(guess[0] == ids, FIRST, np.where(guess[1] == ids, SECOND, SHARE))
        at = models.context + choice
        start = models.bounds.take(at)
        rows = np.flatnonzero(choice == SHARE)
        needed = ids[rows]
        place = models.place_of(needed)
        new[step, rows] = place == 0
        coded.append((start.astype(np.uint16), (models.bounds.take(at + 1) - start).astype(np.uint16), rows.astype(np.int32),
                      models.starts.take(place).astype(np.uint32), models.shares.take(place).astype(np.uint32), U(models.bits)))
        models.update(choice, ids, needed)

    state = np.full(count, START)
    words, written = np.zeros((steps, count), "<u4"), np.zeros(count, np.int64)
    while coded:
        start, share, rows, place, part, bits = coded.pop()
        share, part = share.astype(U), part.astype(U)
        most = share << U(52)
        most[rows] = share[rows] * part << U(52) - bits
        out = np.flatnonzero(state >= most)
        words[written[out], out] = state[out] & U(0xFFFFFFFF)
        written[out] += 1
        state[out] >>= U(32)
        held = state[rows]
        whole = held // part
        state[rows] = (whole << bits) + (held - whole * part) + place
        whole = state // share
        state = (whole << U(TOTAL_BITS)) + (state - whole * share) + start
    words, new = np.ascontiguousarray(words.T), np.ascontiguousarray(new.T)
    result = []
    for n, size in enumerate(sizes.tolist()):
        fresh = blocks[n, :steps][new[n]].astype("<u4")
        wide = bool((fresh >> 16).any())
        plain = fresh.tobytes() if wide else fresh.astype("<u2").tobytes()
        head = np.array((size, zlib.crc32(blocks[n, :size].astype("<u4").tobytes()), state[n], written[n], len(plain) << 1 | wide), HEADER)
        result.append(head.tobytes() + words[n, :written[n]][::-1].tobytes() + plain)
    return result


def encode_blocks(ids: np.ndarray) -> list[bytes]:
    """Code ids below 2**32 in blocks of ``BLOCK_IDS``; each holds its length, checksum and code."""
    count = -(-len(ids) // BLOCK_IDS)
    if not count:
        return []
    if ids.min() < 0 or ids.max() >> ID_BITS:
        raise ValueError("token ids must lie between 0 and 2**32 - 1")
    sizes = np.full(count, BLOCK_IDS)
    sizes[-1] = len(ids) - BLOCK_IDS * (count - 1)
    # the last block is filled up with its first id
    blocks = np.full((count, BLOCK_IDS), ids[BLOCK_IDS * (count - 1)], np.int64)
    blocks.ravel()[:len(ids)] = ids
    return [block for n in range(0, count, BATCH) for block in _encode(blocks[n:n + BATCH], sizes[n:n + BATCH])]


def _decode(blocks: list[bytes]) -> np.ndarray:
    damaged = ValueError("a block of token ids is damaged")
    if min(map(len, blocks)) < HEADER.itemsize:
        raise damaged
    count, heads = len(blocks), np.array([np.frombuffer(b, HEADER, 1)[0] for b in blocks])
    sizes, lengths, fresh = (heads[c].astype(np.int64) for c in ("size", "words", "fresh"))
    ends = HEADER.itemsize + 4 * lengths
    if max(sizes.max(), lengths.max()) > BLOCK_IDS or (ends + (fresh >> 1) != [len(b) for b in blocks]).any():
        raise damaged
    codes, plain = np.zeros((count, int(lengths.max()) + 1), U), np.zeros((count, BLOCK_IDS), np.int64)
    for n, (block, end) in enumerate(zip(blocks, ends.tolist())):
        codes[n, :lengths[n]] = np.frombuffer(block, "<u4", lengths[n], HEADER.itemsize)
        kind = np.dtype("<u4" if fresh[n] & 1 else "<u2")
        ids = np.frombuffer(block, kind, min(BLOCK_IDS, (len(block) - end) // kind.itemsize), end)
        plain[n, :len(ids)] = ids
    codes = np.ascontiguousarray(codes.T)
    models, state = Models(count), heads["state"].astype(U)
    read, taken = np.zeros((2, count), np.int64)
    found = np.zeros((int(sizes.max()), count), np.int64)
    for step in range(len(found)):
        guess, context = models.predict(), models.context
        place = state & U((1 << TOTAL_BITS) - 1)
        choice = (models.bounds.take(context + 1) <= place).astype(np.int64) + (models.bounds.take(context + 2) <= place)
        at = context + choice
        start = models.bounds.take(at)
        state = (models.bounds.take(at + 1) - start) * (state >> U(TOTAL_BITS)) + (place - start)
        ids = np.where(choice == FIRST, guess[0], guess[1])
        rows = np.flatnonzero(choice == SHARE)
        held = state[rows]
        place = held & U((1 << models.bits) - 1)
        at = models.places.take(place.astype(np.int64))
        state[rows] = models.shares.take(at) * (held >> U(models.bits)) + (place - models.starts.take(at))
        needed = np.append(0, models.ids).take(at)
        new = np.flatnonzero(at == 0)
        if len(new):
            needed[new] = plain[rows[new], taken[rows[new]]]
            taken[rows[new]] += 1
        ids[rows] = needed
        found[step] = ids
        models.update(choice, ids, needed)
        more = np.flatnonzero(state < START)
        state[more] = state[more] << U(32) | codes[np.minimum(read[more], len(codes) - 1), more]
        read[more] += 1
    found = np.ascontiguousarray(found.T)
    if (state != START).any() or any(zlib.crc32(found[n, :size].astype("<u4").tobytes()) != heads["checksum"][n]
                                     for n, size in enumerate(sizes.tolist())):
        raise damaged
    return np.concatenate([row[:size] for row, size in zip(found, sizes)])


def decode_blocks(blocks: list[bytes]) -> np.ndarray:
    """The ids of all blocks that were coded together, in order; damaged ones raise ValueError."""
    if not blocks:
        return np.empty(0, np.int64)
    return np.concatenate([_decode(blocks[n:n + BATCH]) for n in range(0, len(blocks), BATCH)])
