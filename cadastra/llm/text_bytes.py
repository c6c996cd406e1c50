"""Whole-batch text primitives on UTF-8 bytes, for use inside Spark tasks.

Texts reach a task as Arrow string columns.  These helpers view a column's
bytes as one array and find words, hash them and hash runs of words for
thousands of texts in a few array operations.  Hashes have 64 bits and are the
same in every task, so they may serve as join keys.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

#: Bytes of text that one pass works on; its arrays take about 40 times that.
BLOCK_BYTES = 2 << 20
#: ASCII white space: space and the control characters 9 to 13.
WHITE_SPACE = (0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D)

_STEP = np.uint64(0x9E3779B97F4A7C15)
_STEP_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
_powers = np.ones(1, np.uint64)
_inverses = np.ones(1, np.uint64)


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (the finaliser of SplitMix64)."""
    x = values ^ (values >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _letter_values() -> np.ndarray:
    values = mix((np.arange(256, dtype=np.uint64) + np.uint64(1)) * _STEP)
    values[ord("A"):ord("Z") + 1] = values[ord("a"):ord("z") + 1]
    return values


_LETTERS = _letter_values()


def spaced_words() -> np.ndarray:
    """Byte classes for words that end at ASCII white space."""
    inside = np.ones(256, bool)
    inside[list(WHITE_SPACE)] = False
    return inside


def plain_words() -> np.ndarray:
    """Byte classes for words of ASCII letters, digits and all other scripts."""
    inside = np.zeros(256, bool)
    inside[0x80:] = True
    for first, last in ("09", "az", "AZ"):
        inside[ord(first):ord(last) + 1] = True
    return inside


def blocks(column, max_bytes: int = BLOCK_BYTES
           ) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Yield (first row, last row + 1, bytes, offsets) for runs of whole texts.

    Null texts count as empty.  A text longer than ``max_bytes`` forms a block
    of its own.
    """
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.cast(pa.large_string())
    if column.null_count:
        column = column.fill_null("")
    if not len(column):
        return
    _, places, content = column.buffers()
    offsets = np.frombuffer(places, np.int64)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(content, np.uint8) if content else np.zeros(0, np.uint8)
    row = 0
    while row < len(column):
        end = int(np.searchsorted(offsets, offsets[row] + max_bytes, "right")) - 1
        end = min(max(end, row + 1), len(column))
        yield row, end, data[offsets[row]:offsets[end]], offsets[row:end + 1] - offsets[row]
        row = end


def word_spans(data: np.ndarray, offsets: np.ndarray, inside: np.ndarray
               ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts, ends and text numbers of all words; no word crosses two texts."""
    mask = inside[data]
    edge = np.zeros(len(data) + 1, bool)
    edge[offsets] = True
    start, end = mask.copy(), mask.copy()
    start[1:] &= ~mask[:-1] | edge[1:-1]
    end[:-1] &= ~mask[1:] | edge[1:-1]
    starts = np.flatnonzero(start)
    return starts, np.flatnonzero(end) + 1, np.searchsorted(offsets, starts, "right") - 1


def _grown(n: int) -> tuple[np.ndarray, np.ndarray]:
    global _powers, _inverses
    if len(_powers) < n:
        steps = np.full(max(n, BLOCK_BYTES + 1), _STEP)
        steps[0] = 1
        _powers = np.cumprod(steps)
        steps[1:] = _STEP_INVERSE
        _inverses = np.cumprod(steps)
    return _powers, _inverses


def running_hash(data: np.ndarray, letters: np.ndarray = _LETTERS) -> np.ndarray:
    """Prefix sums from which ``span_hash`` reads the hash of any byte span."""
    powers, _ = _grown(len(data) + 1)
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(letters[data] * powers[:len(data)], out=sums[1:])
    return sums


def span_hash(sums: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash of each span, A-Z taken as a-z; equal spans have equal hashes."""
    _, inverses = _grown(len(sums))
    return mix((sums[ends] - sums[starts]) * inverses[starts]
               + (ends - starts).astype(np.uint64))


def word_hashes(data: np.ndarray, offsets: np.ndarray, inside: np.ndarray
                ) -> tuple[np.ndarray, np.ndarray]:
    """Hash and text number of every word, in reading order."""
    starts, ends, text = word_spans(data, offsets, inside)
    return span_hash(running_hash(data), starts, ends), text


def word_runs(words: np.ndarray, text: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every run of ``k`` words, and the number of its first word."""
    n = len(words) - k + 1
    if n <= 0:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    total = np.zeros(n, np.uint64)
    for i in range(k):
        total = total * _STEP + words[i:i + n]
    whole = np.flatnonzero(text[:n] == text[k - 1:])
    return mix(total[whole]), whole


def shingle_sets(data: np.ndarray, offsets: np.ndarray, k: int) -> list[np.ndarray]:
    """Sorted distinct k-word shingles of each text, words ending at white space.

    A text of fewer than ``k`` words has its whole word sequence as its one
    shingle; a text without words has none.
    """
    words, text = word_hashes(data, offsets, spaced_words())
    runs, first = word_runs(words, text, k)
    n = len(offsets) - 1
    cuts = np.searchsorted(text[first], np.arange(n + 1))
    bounds = np.searchsorted(text, np.arange(n + 1))
    sets = []
    for i in range(n):
        own = np.sort(runs[cuts[i]:cuts[i + 1]])
        if len(own) > 1:
            own = own[np.concatenate(([True], own[1:] != own[:-1]))]
        elif not len(own) and bounds[i + 1] > bounds[i]:
            few = words[bounds[i]:bounds[i + 1]]
            own = word_runs(few, np.zeros(len(few), np.int64), len(few))[0]
        sets.append(own)
    return sets
