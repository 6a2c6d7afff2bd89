"""Removes strings that occur in earlier documents, found with suffix arrays built by induced sorting."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame

from taskpulse.llm.repeats import Kind, find_repeats

STRING_BYTES = 50


def _place(order: np.ndarray, slots: np.ndarray, letters: np.ndarray, found: np.ndarray, step: int) -> None:
    """Put suffixes into the next free places of their letters' buckets, keeping their order."""
    by_letter = np.argsort(letters, kind="stable")
    letters, found = letters[by_letter], found[by_letter]
    counts = np.bincount(letters, minlength=len(slots))
    within = np.arange(len(found)) - np.repeat(np.cumsum(counts) - counts, counts)
    order[slots[letters] + step * within] = found
    slots += step * counts


def _packed(text: np.ndarray, width: int, beyond: int) -> np.ndarray:
    """The ``width`` (at most 7) letters from each place on as one number, with ``beyond`` places after the end."""
    padded = np.concatenate((text, np.zeros(beyond + width, text.dtype))).astype(np.uint64)
    packed = np.zeros(len(text) + beyond, np.uint64)
    for k in range(width):
        packed *= np.uint64(257)
        packed += padded[k:k + len(packed)]
    return packed


def suffix_array(text: np.ndarray, depth: int) -> np.ndarray:
    """Suffixes of ``text`` (letters from 1 to 256) in the order of their first ``depth`` letters or more.

    Suffixes are classified as smaller or larger than the next one.  Those
    that begin a stretch of smaller ones are sorted, seven letters at a time and
    only as long as they tie; all others follow from them in two passes over
    the buckets of first letters, each taking a bucket's suffixes together.
    """
    count = len(text)
    ends = np.append(np.flatnonzero(text[1:] != text[:-1]), count - 1)  # of stretches of one letter
    smaller = np.append(text[ends[:-1]] < text[ends[1:]], False)
    smaller = np.repeat(smaller, np.diff(np.concatenate(([-1], ends))))
    begins = np.flatnonzero(smaller[1:] & ~smaller[:-1]) + 1

    packed = _packed(text, 7, depth + 7)
    ranks = np.zeros(len(begins), np.int64)
    tied = np.arange(len(begins))
    for at in range(0, depth, 7):
        if not len(tied):
            break
        key = packed[begins[tied] + at]
        by = np.lexsort((key, ranks[tied]))
        old, key, own = ranks[tied][by], key[by], tied[by]
        fresh = np.concatenate(([True], (old[1:] != old[:-1]) | (key[1:] != key[:-1])))
        group = np.concatenate(([True], old[1:] != old[:-1]))
        place = np.arange(len(own))
        ranks[own] = old + np.maximum.accumulate(np.where(fresh, place, 0)) - np.maximum.accumulate(np.where(group, place, 0))
        tied = own[~(fresh & np.append(fresh[1:], True))]
    begins = begins[np.argsort(ranks, kind="stable")]

    sizes = np.bincount(text, minlength=258)
    heads, order = np.concatenate(([0], np.cumsum(sizes)))[:-1], np.full(count, -1)
    tails = heads + sizes - 1
    in_bucket = np.searchsorted(text[begins], np.arange(259))
    slots = heads.copy()
    _place(order, slots, text[-1:], np.array([count - 1]), 1)
    for letter in np.flatnonzero(sizes).tolist():
        done = int(heads[letter])
        while True:
            now = order[done:slots[letter]]
            done = int(slots[letter])
            if not len(now):
                break
            now = now[now > 0] - 1
            now = now[~smaller[now]]
            _place(order, slots, text[now], now, 1)
        now = begins[in_bucket[letter]:in_bucket[letter + 1]] - 1
        _place(order, slots, text[now], now, 1)
    slots = tails.copy()
    for letter in np.flatnonzero(sizes)[::-1].tolist():
        done = int(tails[letter])
        while True:
            now = order[slots[letter] + 1:done + 1][::-1]
            done = int(slots[letter])
            if not len(now):
                break
            now = now[now > 0] - 1
            now = now[smaller[now]]
            _place(order, slots, text[now], now, -1)
        now = order[heads[letter]:slots[letter] + 1][::-1]
        now = now[now > 0] - 1
        now = now[smaller[now]]
        _place(order, slots, text[now], now, -1)
    return order


def common_prefixes(text: np.ndarray, order: np.ndarray, size: int) -> np.ndarray:
    """In text order, whether each suffix shares its first ``size`` letters with the one before it in ``order``."""
    width = min(7, size)
    packed, before = _packed(text, width, size), np.full(len(text), -1)
    before[order[1:]] = order[:-1]
    going = np.flatnonzero(before >= 0)
    for at in [*range(0, size - width, width), size - width]:
        going = going[packed[going + at] == packed[before[going] + at]]
    shared = np.zeros(len(text), bool)
    shared[going] = True
    return shared


def _locate(data: np.ndarray, offsets: np.ndarray, ids: np.ndarray, starts: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Which windows of the snippets also start in a document with a smaller id."""
    owner = np.repeat(np.arange(len(ids)), np.diff(offsets))
    text = data.astype(np.int16) + np.int16(1)
    order = suffix_array(text, size)
    shared = common_prefixes(text, order, size)[order]
    group = np.cumsum(~shared)
    inside = order + size <= offsets[owner[order] + 1]
    order, group = order[inside], group[inside]
    own = ids[owner[order]]
    if not len(order):
        return order, order
    first = np.flatnonzero(np.concatenate(([True], group[1:] != group[:-1])))
    least = np.repeat(np.minimum.reduceat(own, first), np.diff(np.append(first, len(order))))
    found = order[own > least]
    return owner[found], found - offsets[owner[found]]


def _kept_bytes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, covered: np.ndarray) -> tuple[bytes, int, int, int]:
    spans = int(covered[:1].sum() + (covered[1:] & ~covered[:-1]).sum())
    return data[~covered].tobytes(), len(data), int(covered.sum()), spans


def remove_repeated_strings(docs: DataFrame, size: int = STRING_BYTES) -> DataFrame:
    """One row per document: ``doc_id``, ``kept`` (its remaining bytes), ``n_bytes``, ``n_removed`` and ``n_spans``.

    Bytes of the UTF-8 text covered by ``size`` bytes that also start in a
    document with a smaller id are removed; ``n_spans`` counts the gaps.  A
    null text is empty.  Rows without an id come last, and rows with the same id
    do not count against each other.
    """
    kind = Kind(by_word=False, size=size, seed=max(1, size // 2), by_start=False, solve=_locate)
    return find_repeats(docs, kind, _kept_bytes, "kept binary, n_bytes long, n_removed long, n_spans long")
