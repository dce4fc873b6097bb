"""Word-shingle sets of texts and their SetSketch registers."""

from __future__ import annotations

import numpy as np

SHINGLE = 5
REGISTERS = 128
BASE, RATE = 1.001, 20.0

_noise = np.random.default_rng(20230731)
BYTE_CODES = _noise.integers(1, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
PLACE_CODES = _noise.integers(1, 1 << 63, SHINGLE, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
STEP = np.uint64(0x9E3779B97F4A7C15)
BACK = np.uint64(pow(int(STEP), -1, 1 << 64))
#: Random orders of the registers, one per column; a stride through them would tie elements' places together.
ORDERS = _noise.permuted(np.tile(np.arange(REGISTERS)[:, None], 4096), axis=0)
BLANK = np.zeros(256, bool)
BLANK[[9, 10, 11, 12, 13, 32]] = True


def scramble(x: np.ndarray) -> np.ndarray:
    """A mixing step that maps 64-bit integers one to one."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def powers(base: np.uint64, n: int) -> np.ndarray:
    out = np.full(n, base)
    out[0] = 1
    return np.multiply.accumulate(out)


#: Bytes hashed, or shingles sketched, in one step. Longer texts take several.
AT_ONCE = 1 << 19
STEPS, BACKS = powers(STEP, AT_ONCE), powers(BACK, AT_ONCE)


def word_hashes(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where each word of ``data`` (bytes that end with a blank) starts, and a hash of its bytes."""
    edges, sums, backs = [], [], []
    total, blank_before = 0, True
    for at in range(0, len(data), AT_ONCE):
        part = data[at : at + AT_ONCE]
        blank = BLANK[part]
        turns = np.flatnonzero(np.diff(blank, prepend=blank_before))
        running = np.concatenate([np.zeros(1, np.uint64), np.cumsum(BYTE_CODES[part] * STEPS[: len(part)])])
        factor = pow(int(STEP), at, 1 << 64)
        edges.append(turns + at)
        sums.append(running[turns] * np.uint64(factor) + np.uint64(total))
        backs.append(BACKS[turns] * np.uint64(pow(int(BACK), at, 1 << 64)))
        total = (total + int(running[-1]) * factor) % (1 << 64)
        blank_before = blank[-1]
    edges, sums, backs = (np.concatenate(x) if x else np.zeros(0, np.uint64) for x in (edges, sums, backs))
    return edges[::2], scramble((sums[1::2] - sums[::2]) * backs[::2])


def shingle_sets(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """All distinct shingle hashes, text after text and ascending in each, and how many each text has.

    Words are runs without ASCII white space, with A-Z lower-cased. A text
    of fewer than five words is one shingle; one without words has none.
    """
    raw = b"".join(text.encode("utf-8", "surrogatepass").lower() + b" " for text in texts)
    starts, words = word_hashes(np.frombuffer(raw, np.uint8))
    lengths = np.array([len(text.encode("utf-8", "surrogatepass")) + 1 for text in texts])
    owner = np.searchsorted(np.cumsum(lengths), starts, side="right")
    counts = np.bincount(owner, minlength=len(texts))
    windows = max(len(words) - SHINGLE + 1, 0)
    hashes = np.zeros(windows, np.uint64)
    for k in range(SHINGLE):
        hashes += words[k : k + windows] * PLACE_CODES[k]
    inside = owner[:windows] == owner[SHINGLE - 1 :] if windows else np.zeros(0, bool)
    hashes, held = hashes[inside], owner[:windows][inside]
    first = np.cumsum(counts) - counts
    short = np.flatnonzero((counts > 0) & (counts < SHINGLE))
    whole = np.zeros(len(short), np.uint64)
    for k in range(SHINGLE - 1):
        reached = counts[short] > k
        whole[reached] += words[first[short[reached]] + k] * PLACE_CODES[k]
    hashes = scramble(np.concatenate([hashes, whole + counts[short].astype(np.uint64)]))
    held = np.concatenate([held, short])
    order = np.lexsort((hashes, held))
    hashes, held = hashes[order], held[order]
    new = np.ones(len(hashes), bool)
    new[1:] = (hashes[1:] != hashes[:-1]) | (held[1:] != held[:-1])
    return hashes[new], np.bincount(held[new], minlength=len(texts))


def registers(hashes: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """SetSketch registers (16-bit), a row per set.

    Each element gives every register a point, the nth in the nth of
    ``REGISTERS`` equal parts of an exponential distribution, in an order of
    its own. A register keeps its least point, stored as a power of
    ``BASE``. Once a set's registers are all filled, later points can't win,
    so large sets need one or two points per element. Rows of empty sets are 0.
    Very many elements are sketched in parts, whose registers are merged.
    """
    if len(hashes) > AT_ONCE:
        edges = np.concatenate([[0], np.cumsum(sizes)])
        merged = np.zeros((len(sizes), REGISTERS), np.uint16)
        for at in range(0, len(hashes), AT_ONCE):
            own = np.diff(np.clip(edges, at, at + AT_ONCE))
            np.maximum(merged, registers(hashes[at : at + AT_ONCE], own), out=merged)
        return merged
    least = np.full((len(sizes), REGISTERS), np.inf)
    owner = np.repeat(np.arange(len(sizes)), sizes)
    order = (hashes >> np.uint64(20)) % np.uint64(ORDERS.shape[1])
    for turn in range(REGISTERS):
        if not len(owner):
            break
        drawn = scramble(hashes + np.array([turn + 1], np.uint64) * STEP) >> np.uint64(11)
        np.minimum.at(least.reshape(-1), owner * REGISTERS + ORDERS[turn][order], (turn + drawn / float(1 << 53)) / REGISTERS)
        open_sets = np.isinf(least).any(1)
        going = open_sets[owner]
        if not going.all():
            owner, hashes, order = owner[going], hashes[going], order[going]
    least[sizes == 0] = 0.5
    points = -np.log1p(-np.minimum(least, 1 - 1e-16)) / RATE
    found = np.clip(np.floor(1 - np.log(np.maximum(points, 1e-300)) / np.log(BASE)), 1, 65535)
    found[sizes == 0] = 0
    return found.astype(np.uint16)


def may_reach(
    one: np.ndarray, other: np.ndarray, sizes: np.ndarray, other_sizes: np.ndarray, least: float, doubt: float = 8.0
) -> np.ndarray:
    """Whether pairs of sets, known by registers and sizes, may have Jaccard similarity ``least`` or more.

    The likelihood of a similarity follows from how many registers are
    higher in one set, in the other, or equal. A pair is ruled out if the
    sizes alone forbid it, or if the likeliest similarity is more than
    ``exp(doubt)`` times as likely as any from ``least`` on.
    """
    above, below = (one > other).sum(1), (one < other).sum(1)
    share = sizes / np.maximum(sizes + other_sizes, 1)
    top = np.minimum(share, 1 - share) / np.maximum(np.maximum(share, 1 - share), 1e-9)

    def chance(part: np.ndarray) -> np.ndarray:
        return np.clip(-np.log1p(-np.clip(part, 0, 1) * (BASE - 1) / BASE) / np.log(BASE), 1e-9, 1)

    def likelihood(jaccard: float) -> np.ndarray:
        bounded = np.minimum(jaccard, top)
        up, down = chance(share - (1 - share) * bounded), chance(1 - share - share * bounded)
        level = np.clip(1 - up - down, 1e-9, 1)
        return above * np.log(up) + below * np.log(down) + (REGISTERS - above - below) * np.log(level)

    reaching = np.max([likelihood(j) for j in np.linspace(least, 1, 11)], 0)
    best = np.maximum(reaching, np.max([likelihood(j) for j in np.linspace(0, least, 16)], 0))
    return (top >= least) & (best - reaching < doubt)
