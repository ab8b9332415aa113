"""64-bit hashes of words and of runs of words, for many texts at once in numpy.

Words are what lies between spaces, tabs and line breaks (0x20, 0x09 to 0x0D). Equal words
have equal hashes on every machine.
"""

from collections.abc import Iterable, Iterator

import numpy as np

_IS_GAP = np.isin(np.arange(256), [0x20, *range(0x09, 0x0E)])
_LOWER = np.array([b + 32 if 65 <= b <= 90 else b for b in range(256)], np.uint8)
_ODD = 0x9E3779B97F4A7C15
_INVERSE = pow(_ODD, -1, 1 << 64)
_powers: dict[int, np.ndarray] = {}
# Bytes of text that are hashed at a time, unless a single text is longer.
AT_ONCE = 1 << 20


def mix(codes: np.ndarray) -> np.ndarray:
    """Spreads each code over all 64 bits."""
    codes = (codes ^ (codes >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    codes = (codes ^ (codes >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return codes ^ (codes >> np.uint64(31))


def _powers_of(base: int, n: int) -> np.ndarray:
    if base not in _powers or len(_powers[base]) < n:
        factors = np.full(max(n, 2 * AT_ONCE), base, np.uint64)
        factors[0] = 1
        _powers[base] = np.multiply.accumulate(factors)
    return _powers[base][:n]


def word_codes(texts: list[bytes], lower: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words of the UTF-8 texts, and where each text's words start and the last end.

    ``lower`` reads A to Z as a to z.
    """
    codes, counts = [np.empty(0, np.uint64)], [0]
    for chunk in in_chunks(((t,) for t in texts), AT_ONCE):
        own, bounds = _word_codes([t for (t,) in chunk], lower)
        codes.append(own)
        counts += np.diff(bounds).tolist()
    return np.concatenate(codes), np.cumsum(counts)


def _word_codes(texts: list[bytes], lower: bool) -> tuple[np.ndarray, np.ndarray]:
    data = np.frombuffer(b" " + b" ".join(texts) + b" ", np.uint8)
    data = _LOWER[data] if lower else data
    gap = _IS_GAP[data]
    edges = np.flatnonzero(gap[1:] != gap[:-1]) + 1
    starts, ends = edges[::2], edges[1::2]
    sums = np.cumsum((data.astype(np.uint64) + np.uint64(1)) * _powers_of(_ODD, len(data)), dtype=np.uint64)
    codes = (sums[ends - 1] - sums[starts - 1]) * _powers_of(_INVERSE, len(data))[starts]
    places = np.cumsum([1] + [len(t) + 1 for t in texts])
    return mix(codes), np.searchsorted(starts, places)


def run_codes(codes: np.ndarray, n: int) -> np.ndarray:
    """A hash for each run of ``n`` consecutive codes; empty if there are fewer."""
    if len(codes) < n:
        return codes[:0]
    done, width, block, size = None, 0, codes, 1
    while size <= n:
        factor = np.uint64(pow(_ODD, size, 1 << 64))
        if n & size:
            most = len(codes) - width - size + 1
            done = block if done is None else done[:most] * factor + block[width : width + most]
            width += size
        block = block[:-size] * factor + block[size:]
        size *= 2
    return mix(done)


def in_chunks(rows: Iterable[tuple], size: int, text_at: int = -1) -> Iterator[list[tuple]]:
    """Lists of rows whose encoded texts have about ``size`` bytes together."""
    held, total = [], 0
    for row in rows:
        held.append(row)
        total += len(row[text_at])
        if total >= size:
            yield held
            held, total = [], 0
    if held:
        yield held
