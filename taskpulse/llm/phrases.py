"""Removes phrases that occur earlier in the corpus, located by Aho-Corasick automata."""

from __future__ import annotations

import ahocorasick
import numpy as np
from pyspark.sql import DataFrame

from taskpulse.llm import words
from taskpulse.llm.repeats import Kind, find_repeats

PHRASE_WORDS = 20
_LETTERS = 0x10F000 - 0x800  # words are written as single letters, leaving out surrogates


def _locate(data: np.ndarray, offsets: np.ndarray, ids: np.ndarray, starts: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Which windows of the snippets occur earlier.

    The phrases that recur are confirmed first.  One automaton holds them, with
    their first occurrences, and all snippets are streamed through it.
    """
    begins, ends, bounds = words.find_words(data, offsets)
    _, codes = np.unique(words.hash_spans(data, begins, ends), return_inverse=True)
    codes = codes % _LETTERS
    text = (codes + np.where(codes < 0xD800 - 1, 1, 0x801)).astype(np.uint32).tobytes().decode("utf-32-le")
    hashes = words.hash_windows(codes.astype(np.uint64) + np.uint64(1), size)
    owner = np.repeat(np.arange(len(ids)), np.diff(bounds))[:len(hashes)]
    inside = np.flatnonzero(np.arange(len(hashes)) + size <= bounds[owner + 1])
    owner, at = owner[inside], starts[owner[inside]] + inside - bounds[owner[inside]]
    order = np.lexsort((at, ids[owner], hashes[inside]))
    sorted_hashes = hashes[inside][order]
    new = np.concatenate(([True], sorted_hashes[1:] != sorted_hashes[:-1]))
    recurs = new & ~np.append(new[1:], True)

    automaton = ahocorasick.Automaton()
    for k in order[recurs].tolist():
        begin = int(inside[k])
        automaton.add_word(text[begin:begin + size], (int(ids[owner[k]]), int(at[k])))
    snippets, windows = [], []
    if len(automaton):
        automaton.make_automaton()
        for snippet, (a, b, own, start) in enumerate(zip(bounds[:-1].tolist(), bounds[1:].tolist(), ids.tolist(), starts.tolist(), strict=True)):
            for end, first in automaton.iter(text[a:b]):
                window = end + 1 - size
                if first < (own, start + window):
                    snippets.append(snippet)
                    windows.append(window)
    return np.array(snippets, np.int64), np.array(windows, np.int64)


def _kept_words(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, covered: np.ndarray) -> tuple[str, int, int]:
    body = data.tobytes()
    kept = b" ".join(body[a:b] for a, b in zip(starts[~covered].tolist(), ends[~covered].tolist(), strict=True))
    return kept.decode("utf-8", "replace"), len(starts), int(covered.sum())


def remove_repeated_phrases(docs: DataFrame, size: int = PHRASE_WORDS) -> DataFrame:
    """One row per document: ``doc_id``, ``kept`` (its remaining words, one space between them), ``n_words`` and ``n_removed``.

    Words covered by ``size`` consecutive words that also start earlier are
    removed: in a document with a smaller id, or before in the same one.  A null
    text has no words.  Rows without an id come last; rows that repeat an id and
    text do not count as earlier than each other.
    """
    kind = Kind(by_word=True, size=size, seed=max(1, size * 3 // 10), by_start=True, solve=_locate)
    return find_repeats(docs, kind, _kept_words, "kept string, n_words long, n_removed long")
