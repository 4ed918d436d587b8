"""Word-level removal of repeated passages, by matching statistics over suffix automata."""

from __future__ import annotations

from itertools import count

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from attackscope.llm import textops as ops
from attackscope.llm.repeated_spans import Unit, cut_repeats

LENGTH = 20  # words
_GRAM = 6


class SuffixAutomaton:
    """All substrings of the symbols seen so far."""

    def __init__(self) -> None:
        self.next: list[dict[object, int]] = [{}]
        self.link, self.length, self.last = [-1], [0], 0

    def extend(self, symbol: object) -> int:
        """Append a symbol; the length of the longest suffix that already occurred before."""
        follow, link, length = self.next, self.link, self.length
        new, state = len(follow), self.last
        follow.append({})
        length.append(length[state] + 1)
        link.append(0)
        while state >= 0 and symbol not in follow[state]:
            follow[state][symbol] = new
            state = link[state]
        if state >= 0:
            target = follow[state][symbol]
            if length[target] != length[state] + 1:
                copy = len(follow)
                follow.append(follow[target].copy())
                length.append(length[state] + 1)
                link.append(link[target])
                link[target] = copy
                while state >= 0 and follow[state].get(symbol) == target:
                    follow[state][symbol] = copy
                    state = link[state]
                target = copy
            link[new] = target
        self.last = new
        return length[link[new]]


def repeated_windows(segments: list[bytes], windows: list[int], length: int = LENGTH) -> np.ndarray:
    """For the first ``windows[i]`` words of each segment: does the window there occur earlier?

    The segments are streamed through an automaton of everything before them. A
    window is a repeat if the match that ends with it is at least as long.
    """
    automaton, again, border = SuffixAutomaton(), [], count()
    for segment, n in zip(segments, windows, strict=True):
        matches = [automaton.extend(word) for word in segment.split(b" ") if word]
        again += [m >= length for m in matches[length - 1 : length - 1 + n]]
        automaton.extend(next(border))  # equals no word, so that no match crosses segments
    return np.array(again, bool)


def _cut(texts: ops.Texts, words: ops.Words, gone: np.ndarray) -> np.ndarray:
    """Bytes that stay when a removed word goes together with the white space after it."""
    edges = np.append(words.starts, len(texts.data))
    ends = np.minimum(edges[1:], texts.bounds[1:][words.owner])
    steps = np.zeros(len(texts.data) + 1, np.int32)
    np.add.at(steps, words.starts[gone], 1)
    np.add.at(steps, ends[gone], -1)
    return np.cumsum(steps[:-1], dtype=np.int32) == 0


def remove_repeated_passages(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """``docs`` with every passage of ``length`` words or more that occurred earlier cut from ``text``.

    ``docs`` needs ``doc_id`` (a whole number) and ``text``. Words are compared
    unchanged, whatever white space separates them. Added columns: ``_n_words``
    and ``_n_removed``. Null texts stay null and have no words; shorter texts
    stay whole. See ``cut_repeats`` for rows without an id and repeated rows.
    """
    search = lambda segments, windows: repeated_windows(segments, windows, length)
    unit = Unit(lambda texts: ops.runs(texts, ops.NOT_SPACE), ops.single_spaced, length, min(_GRAM, length), search)
    cut = cut_repeats(docs, unit, _cut).withColumn("text", F.col("_kept").cast("string"))
    return cut.select(*docs.columns, F.col("_n_units").alias("_n_words"), "_n_removed")
