"""Words, lines and their 64-bit hashes, computed in NumPy over whole texts.

A word is a run of characters other than the space and the controls tab to carriage
return, which is what ``bytes.split()`` yields on UTF-8. A null text counts as empty.
Hashes depend on the bytes alone, so every executor computes the same ones.
"""

from __future__ import annotations

import numpy as np

SPACES = b" \t\n\x0b\x0c\r"
SLICE = 1 << 20  # bytes hashed at once; longer texts are cut between words

_IS_SPACE = np.zeros(256, dtype=bool)
_IS_SPACE[list(SPACES)] = True
_BASE = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(int(_BASE), -1, 1 << 64))
_POWERS: dict[str, np.ndarray] = {}


def mix(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every input bit affects every output bit."""
    x = values ^ (values >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_BYTE_CODES = mix(np.arange(1, 257, dtype=np.uint64) * _BASE)


def encode(text: str | None) -> bytes:
    """UTF-8 bytes of a text; empty for a null one."""
    return b"" if text is None or text != text else text.encode("utf-8", "surrogatepass")


def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the base and of its inverse modulo 2**64, kept between calls."""
    if "up" not in _POWERS or len(_POWERS["up"]) < n:
        size = max(n, 1 << 16)
        for name, base in (("up", _BASE), ("down", _INVERSE)):
            steps = np.full(size, base, dtype=np.uint64)
            steps[0] = 1
            _POWERS[name] = np.cumprod(steps)
    return _POWERS["up"], _POWERS["down"]


class SpanHasher:
    """Hashes any spans of a sequence of 64-bit symbol codes, by differences of one running
    sum of a polynomial. Equal spans hash alike wherever they stand."""

    def __init__(self, codes: np.ndarray) -> None:
        up, self.down = _powers(len(codes) + 1)
        self.total = np.zeros(len(codes) + 1, dtype=np.uint64)
        np.cumsum(codes * up[: len(codes)], out=self.total[1:])

    def __call__(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mix((self.total[ends] - self.total[starts]) * self.down[starts] + (ends - starts).astype(np.uint64))


def word_spans(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and end offsets of the words in a byte array."""
    inside = np.zeros(len(data) + 2, dtype=np.int8)
    inside[1:-1] = ~_IS_SPACE[data]
    edges = np.flatnonzero(np.diff(inside))
    return edges[::2], edges[1::2]


def slices(data: bytes, size: int = SLICE) -> list[bytes]:
    """Cut long data into pieces of about ``size`` bytes, never inside a word."""
    if len(data) <= size:
        return [data] if data else []
    pieces, start = [], 0
    while start < len(data):
        end = min(start + size, len(data))
        while end < len(data) and data[end] not in SPACES:
            end += 1
        pieces.append(data[start:end])
        start = end
    return pieces


def word_hashes(data: bytes) -> np.ndarray:
    """One 64-bit hash per word, in text order."""
    parts = []
    for piece in slices(data):
        array = np.frombuffer(piece, dtype=np.uint8)
        parts.append(SpanHasher(_BYTE_CODES[array])(*word_spans(array)))
    if not parts:
        return np.empty(0, dtype=np.uint64)
    return parts[0] if len(parts) == 1 else np.concatenate(parts)


def window_hashes(hashes: np.ndarray, size: int) -> np.ndarray:
    """Order-sensitive hash of every run of ``size`` consecutive values."""
    n = len(hashes) - size + 1
    if n <= 0:
        return np.empty(0, dtype=np.uint64)
    out = hashes[:n].copy()
    for k in range(1, size):
        out = out * _BASE + hashes[k : k + n]
    return mix(out)


def shingles(words: np.ndarray, size: int) -> np.ndarray:
    """Hash of every run of ``size`` words; fewer words, if any, count as one run."""
    return window_hashes(words, min(size, len(words)) or size)


def shingle_set(data: bytes, size: int) -> np.ndarray:
    """Sorted distinct hashes of a text's word runs."""
    return np.unique(shingles(word_hashes(data), size))
