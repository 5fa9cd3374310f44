"""Text fingerprints that can be subtracted: invertible Bloom lookup sketches of pieces of text.

Texts are cut where their content says so, wherever that stands, so an
insertion changes only the pieces around it. Every piece's digest is added to
three cells of a small table. The difference of two tables holds only the pieces that the texts don't share;
cells with a single one give it away, and taking it out of its other cells
opens more of them. If that gets stuck, both texts are sketched anew in a
larger table.

A fingerprint holds the text's first table, its number of pieces, and counters
to which each piece adds or takes one. How alike two texts are follows from
their fingerprints alone: if the difference of their tables can be peeled it is
exact, else the squared differences of the counters estimate it.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame

CELLS, COUNTERS = 36, 256
BATCH_ROWS = 1000
# How many bytes to either side decide on a cut. Pieces have about twice as many, so texts of a line or less can be compared too.
REACH = 5


def _mixed(values: np.ndarray, salt: int) -> np.ndarray:
    """Values spread evenly over 64 bits, another way for each salt."""
    values = (values ^ np.uint64(salt * 0x632BE5AB)) * np.uint64(0x9E3779B97F4A7C15)
    values ^= values >> np.uint64(29)
    values *= np.uint64(0xBF58476D1CE4E5B9)
    return values ^ (values >> np.uint64(32))


def _piece_ends(text: bytes) -> np.ndarray:
    """Where the pieces of a text end: after each four bytes whose hash is the lowest within reach, and at its end."""
    values = np.frombuffer(text, np.uint8).astype(np.uint32)
    hashes = values.copy()
    for back in range(1, 4):
        hashes[back:] |= values[:-back] << np.uint32(8 * back)
    hashes *= np.uint32(0x9E3779B1)
    hashes ^= hashes >> np.uint32(15)
    hashes *= np.uint32(0x85EBCA77)
    lowest = hashes.copy()
    for step in range(1, REACH + 1):
        np.minimum(lowest[step:], hashes[:-step], out=lowest[step:])
        np.minimum(lowest[:-step], hashes[step:], out=lowest[:-step])
    ends = hashes == lowest
    ends[-1:] = True
    return np.flatnonzero(ends) + 1


def _piece_digests(text: bytes) -> np.ndarray:
    ends = _piece_ends(text).tolist()
    return np.fromiter((xxhash.xxh3_64_intdigest(text[a:b]) for a, b in zip([0, *ends], ends)), np.uint64, len(ends))


def paragraph_digests(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Positions of the texts and digests of their pieces; repeats within a text get digests of their own."""
    parts = [_piece_digests(text.encode()) for text in texts]
    owner = np.repeat(np.arange(len(texts)), [len(part) for part in parts])
    digests = np.concatenate([np.empty(0, np.uint64), *parts])
    order = np.lexsort((digests, owner))
    owner, digests = owner[order], digests[order]
    first = np.ones(len(digests), bool)
    first[1:] = (digests[1:] != digests[:-1]) | (owner[1:] != owner[:-1])
    positions = np.arange(len(digests))
    times = positions - np.maximum.accumulate(np.where(first, positions, 0))
    return owner, np.where(times > 0, _mixed(digests + times.astype(np.uint64), 7), digests)


class Sketches:
    """One table for each text: counts, digest sums and check sums of its cells, which lie in three equal parts.

    Only ``check_bits`` of the check sums count.
    """

    def __init__(self, parts: np.ndarray, check_bits: int = 64):
        self.mask = np.uint64(2**check_bits - 1)
        self.parts = parts.astype(np.int64)
        self.starts = np.concatenate(([0], np.cumsum(3 * self.parts)))
        self.counts = np.zeros(self.starts[-1], np.int64)
        self.sums, self.checks = np.zeros((2, self.starts[-1]), np.uint64)

    def add(self, owner: np.ndarray, digests: np.ndarray, times: np.ndarray | int) -> np.ndarray:
        """Add digests, each so many times, and return the cells they are in."""
        part = self.parts[owner]
        spread = _mixed(digests, 3) ^ _mixed(part.astype(np.uint64), 5)
        places = np.concatenate([
            self.starts[owner] + i * part + ((_mixed(spread, 11 + i) >> np.uint64(2)).astype(np.int64) % part) for i in range(3)])
        times = np.broadcast_to(times, digests.shape)
        signs = times.astype(np.uint64)
        np.add.at(self.counts, places, np.tile(times, 3))
        np.add.at(self.sums, places, np.tile(digests * signs, 3))
        np.add.at(self.checks, places, np.tile(_mixed(digests, 1) * signs, 3))
        return places

    def peel(self) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Owners, digests and times of what can be taken out, and which tables are empty then."""
        owners, all_digests, all_times = [], [], []
        cells = np.arange(len(self.counts))
        # Each turn empties a cell of a table for good. Only a wrong digest, which a short check sum can let pass, could be
        # taken out and put back for ever; its table stays unfinished.
        for _ in range(3 * self.parts.max(initial=0)):
            cells = cells[np.abs(self.counts[cells]) == 1]
            if not len(cells):
                break
            times = self.counts[cells]
            digests = self.sums[cells] * times.astype(np.uint64)
            sound = (_mixed(digests, 1) * times.astype(np.uint64) - self.checks[cells]) & self.mask == 0
            owner = np.searchsorted(self.starts, cells[sound], side="right") - 1
            _, once = np.unique(digests[sound] ^ _mixed(owner.astype(np.uint64), 9), return_index=True)
            owner, digests, times = owner[once], digests[sound][once], times[sound][once]
            cells = self.add(owner, digests, -times)
            owners.append(owner)
            all_digests.append(digests)
            all_times.append(times)
        left = np.concatenate(([0], np.cumsum((self.counts != 0) | (self.sums != 0) | (self.checks & self.mask != 0))))
        empty = left[self.starts[1:]] == left[self.starts[:-1]]
        none = np.empty(0, np.int64)
        return (np.concatenate([none, *owners]), np.concatenate([none.astype(np.uint64), *all_digests]),
                np.concatenate([none, *all_times]), empty)

    def cells(self) -> np.ndarray:
        return np.rec.fromarrays([self.counts, self.sums, self.checks], dtype=CELL)


# How a fingerprint stores a cell; differences of counts and check sums need no more bits.
CELL = np.dtype("<i2,<u8,<u2")


def _counters(n: int, owner: np.ndarray, digests: np.ndarray) -> np.ndarray:
    """For each text the counters of its pieces, each of which adds or takes one at one place."""
    spread = _mixed(digests, 13)
    places = owner * COUNTERS + (spread >> np.uint64(8)).astype(np.int64) % COUNTERS
    signs = (spread & np.uint64(1)).astype(np.float64) * 2 - 1
    return np.bincount(places, signs, n * COUNTERS).astype(np.int64).astype("<i2").reshape(n, COUNTERS)


def fingerprints(n: int, owner: np.ndarray, digests: np.ndarray) -> list[str]:
    table = Sketches(np.full(n, CELLS // 3))
    table.add(owner, digests, 1)
    sizes, counters = np.bincount(owner, minlength=n).astype("<i8"), _counters(n, owner, digests)
    cells = table.cells().reshape(n, CELLS)
    return [base64.b64encode(sizes[i].tobytes() + counters[i].tobytes() + cells[i].tobytes()).decode() for i in range(n)]


def likeness(first: list[str], second: list[str]) -> np.ndarray:
    """How alike texts are, by their fingerprints: common pieces as a share of those of both, 1 if neither has any."""
    n = len(first)
    width = 8 + 2 * COUNTERS + CELL.itemsize * CELLS
    raw = np.frombuffer(b"".join(map(base64.b64decode, [*first, *second])), np.uint8).reshape(2, n, width)
    sizes = np.ascontiguousarray(raw[..., :8]).view("<i8")[..., 0]
    counters = np.ascontiguousarray(raw[..., 8:8 + 2 * COUNTERS]).view("<i2")
    cells = np.ascontiguousarray(raw[..., 8 + 2 * COUNTERS:]).view(CELL)
    estimate = ((counters[0] - counters[1]).astype(np.int64) ** 2).sum(1)
    differing = np.clip(estimate, np.abs(sizes[0] - sizes[1]), sizes.sum(0))
    left = Sketches(np.full(n, CELLS // 3), check_bits=16)
    left.counts = (cells["f0"][0] - cells["f0"][1]).astype(np.int64).ravel()
    left.sums = (cells["f1"][0] - cells["f1"][1]).ravel()
    left.checks = (cells["f2"][0] - cells["f2"][1]).astype(np.uint64).ravel()
    owner, digests, times, peeled = left.peel()
    # What was taken out and put back again doesn't differ.
    _, first, same = np.unique(digests ^ _mixed(owner.astype(np.uint64), 9), return_index=True, return_inverse=True)
    gone = np.bincount(same, times, len(first)) != 0
    differing = np.where(peeled, np.bincount(owner[first[gone]], minlength=n), differing)
    every = sizes.sum(0) + differing
    return np.where(every > 0, (sizes.sum(0) - differing) / np.maximum(every, 1), 1.0)


def differences(n: int, a: tuple[np.ndarray, np.ndarray], b: tuple[np.ndarray, np.ndarray]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Positions, digests and sides (1: only in the first, -1: only in the second) of what ``n`` pairs of texts don't share.

    Pairs whose table can't be peeled are sketched again in a larger one, until all are done.
    """
    # A table too small for what differs would only tell how large the next one has to be; the counters tell that at once.
    estimate = ((_counters(n, *a) - _counters(n, *b)).astype(np.int64) ** 2).sum(1)
    pairs, parts, found = np.arange(n), np.maximum(CELLS // 3, estimate // 2), []
    while len(pairs):
        place = np.full(n, -1)
        place[pairs] = np.arange(len(pairs))
        left = Sketches(parts)
        for (owner, digests), side in ((a, 1), (b, -1)):
            open_pair = place[owner] >= 0
            left.add(place[owner[open_pair]], digests[open_pair], side)
        # The squared counts of a table add up to about three times the number of digests in it.
        squares = np.concatenate(([0], np.cumsum(left.counts ** 2)))
        expected = (squares[left.starts[1:]] - squares[left.starts[:-1]]) // 3
        owner, digests, sides, done = left.peel()
        real = done[owner]
        found.append((pairs[owner[real]], digests[real], sides[real]))
        pairs, parts = pairs[~done], np.maximum(2 * parts, np.minimum(expected // 2, 64 * parts))[~done]
    return tuple(np.concatenate(x) for x in zip(*found)) if found else (np.empty(0, np.int64),) * 3


def compare_versions(docs: DataFrame, versions: list[str], keep: tuple[str, ...] = ()) -> DataFrame:
    """Fingerprint of each text and of its other versions, and how alike they are.

    ``docs`` has doc_id, text and the text columns named in ``versions``. Returns
    doc_id, the columns in ``keep``, ``fingerprint`` and for each version ``<name>_fingerprint``,
    ``<name>_removed`` and ``<name>_added`` (pieces that only the text or only
    the version has) and ``<name>_likeness`` of the two fingerprints. Null texts are empty. Repeated rows stay,
    other columns are left out, and no rows give none.
    """

    def cut(texts: pd.Series, known: dict[str, tuple[np.ndarray, str]]) -> tuple[tuple[np.ndarray, np.ndarray], list[str]]:
        """Digests and fingerprints of the texts; those in ``known`` aren't cut again, and new ones join it."""
        texts = [text or "" for text in texts]
        new = [text for text in dict.fromkeys(texts) if text not in known]
        owner, digests = paragraph_digests(new)
        parts = np.split(digests, np.searchsorted(owner, np.arange(1, len(new))))
        known.update(zip(new, zip(parts, fingerprints(len(new), owner, digests))))
        parts, prints = zip(*map(known.get, texts))
        return (np.repeat(np.arange(len(texts)), [len(part) for part in parts]), np.concatenate(parts)), list(prints)

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for whole in batches:
            for start in range(0, len(whole), BATCH_ROWS):
                batch = whole.iloc[start:start + BATCH_ROWS]
                n = len(batch)
                known = {}
                digests, own = cut(batch["text"], known)
                out = {name: batch[name].to_numpy() for name in ("doc_id", *keep)} | {"fingerprint": own}
                for version in versions:
                    other, its = cut(batch[version], known)
                    owner, _, sides = differences(n, digests, other)
                    removed, added = (np.bincount(owner[sides == side], minlength=n) for side in (1, -1))
                    out |= {f"{version}_fingerprint": its, f"{version}_removed": removed, f"{version}_added": added,
                            f"{version}_likeness": likeness(own, its)}
                yield pd.DataFrame(out)

    parts = {"fingerprint": "string", "removed": "long", "added": "long", "likeness": "double"}
    fields = {"doc_id": "long"} | {name: docs.schema[name].dataType.simpleString() for name in keep} | {"fingerprint": "string"} | {
        f"{version}_{part}": kind for version in versions for part, kind in parts.items()}
    return docs.select("doc_id", "text", *versions, *keep).mapInPandas(compare, ", ".join(f"`{n}` {k}" for n, k in fields.items()))
