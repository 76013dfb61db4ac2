"""Word hashes of whole Arrow batches of texts, computed with numpy.

A text is a run of UTF-8 bytes.  Every byte belongs to a class (0 separates
words), and a word is a longest run of bytes of one class.  Words become 64-bit
hashes; n-grams are formed from the hashes, never from strings.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Bytes hashed at once, unless a word is longer; longer texts are cut at a separator and joined again.
WINDOW = 1 << 17

_BASE = np.uint64(0x9E3779B97F4A7C15)
_LOWER = bytes(range(256)).lower()


#: Byte classes under which space and the bytes 09-0D separate words.
SPACED_WORDS = bytes(int(b not in b" \t\n\v\f\r") for b in range(256))
#: The same, but a run of ASCII symbols is a word of its own.
SPLIT_SYMBOLS = bytes(2 if 32 < b < 127 and not chr(b).isalnum() else SPACED_WORDS[b] for b in range(256))


def mix(h: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that all their bits depend on all input bits."""
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(32))


class _Powers:
    """Powers of the hash base and of its inverse, as long as was ever needed."""

    up = down = np.ones(1, dtype=np.uint64)

    @classmethod
    def get(cls, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(cls.up) < n:
            inverse = np.uint64(pow(int(_BASE), -1, 1 << 64))
            for name, base in (("up", _BASE), ("down", inverse)):
                steps = np.full(n, base, dtype=np.uint64)
                steps[0] = 1
                setattr(cls, name, np.cumprod(steps, dtype=np.uint64))
        return cls.up, cls.down


def _hash_window(data: bytes, starts: np.ndarray, classes: bytes, first: int | None) -> tuple[np.ndarray, np.ndarray]:
    """Hashes and first bytes of the words in ``data``; no word crosses one of ``starts``."""
    kind = np.frombuffer(data.translate(classes), dtype=np.uint8)
    edge = np.empty(len(data), dtype=bool)
    edge[0] = True
    np.not_equal(kind[1:], kind[:-1], out=edge[1:])
    edge[starts[starts < len(data)]] = True
    at = np.flatnonzero(edge)
    up, down = _Powers.get(len(data))
    letters = np.frombuffer(data.translate(_LOWER), dtype=np.uint8)
    sums = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum((letters + np.uint64(1)) * up[: len(data)], out=sums[1:])
    word = np.flatnonzero(kind[at])
    begin, end = at[word], np.append(at, len(data))[word + 1]
    if first:
        end = np.minimum(end, begin + first)
    return mix((sums[end] - sums[begin]) * down[begin]), begin


def pieces(texts: pa.Array, most: int = 1 << 21) -> Iterator[pa.Array]:
    """Cut a binary array into runs of texts of about ``most`` bytes, to bound memory."""
    ends = np.cumsum(pc.binary_length(texts).fill_null(0).to_numpy(zero_copy_only=False), dtype=np.int64)
    begin = 0
    while begin < len(texts):
        before = ends[begin - 1] if begin else 0
        end = max(begin + 1, int(np.searchsorted(ends, before + most, side="right")))
        yield texts.slice(begin, end - begin)
        begin = end


def word_hashes(texts: pa.Array, classes: bytes, first: int | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words of a binary Arrow array, A-Z in lower case.

    Returns the hashes and ``bounds``: text i has ``hashes[bounds[i]:bounds[i + 1]]``.
    A null text has no words.  With ``first``, a hash is that of a word's first
    ``first`` bytes, which stands for its stem.
    """
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    buffers = texts.buffers()
    offsets = np.frombuffer(buffers[1], dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = buffers[2] or pa.py_buffer(b"")
    hashes, places = [], []
    for begin, end in _windows(data, offsets, classes):
        inside = offsets[np.searchsorted(offsets, begin) : np.searchsorted(offsets, end)] - begin
        found, at = _hash_window(data[begin:end].to_pybytes(), inside, classes, first)
        hashes.append(found)
        places.append(at + begin)
    if not hashes:
        return np.empty(0, dtype=np.uint64), np.zeros(len(texts) + 1, dtype=np.int64)
    return np.concatenate(hashes), np.searchsorted(np.concatenate(places), offsets)


def _windows(data: pa.Buffer, offsets: np.ndarray, classes: bytes) -> Iterator[tuple[int, int]]:
    """Cut the bytes between texts or, within a longer text, after a separator."""
    begin, last = int(offsets[0]), int(offsets[-1])
    while begin < last:
        end = int(offsets[np.searchsorted(offsets, begin + WINDOW, side="right") - 1])
        if end <= begin:
            end = min(begin + WINDOW, last)
            cut = data[begin:end].to_pybytes().translate(classes).rfind(0) + 1
            text_end = int(offsets[np.searchsorted(offsets, begin, side="right")])
            if text_end <= end:
                end = text_end
            elif cut:
                end = begin + cut
            while not cut and end < text_end:
                ahead = min(end + WINDOW, text_end)
                cut = data[end:ahead].to_pybytes().translate(classes).find(0) + 1
                end = end + cut if cut else ahead
        yield begin, end
        begin = end


def shingles(words: np.ndarray, n: int) -> np.ndarray:
    """Hashes of the n-word shingles of one text, repeats included.

    A text of fewer words is one shingle; a text without words has none.
    """
    if not len(words):
        return words
    span = min(n, len(words))
    out = np.full(len(words) - span + 1, np.uint64(span))
    for k in range(span):
        out = (out + words[k : k + len(out)]) * _BASE
        out ^= out >> np.uint64(29)
    return mix(out)
