"""Order of the suffixes of many strings by their first symbols.

Suffixes are sorted by their first word of eight bytes, and those that share it by the next
word, and so on. A suffix that differs from all others is in its place for good, so each
further word is read only where texts agree up to it.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np

WORD = 8


def word_columns(text: np.ndarray, width: int) -> list[np.ndarray]:
    """The words that make up the `width` bytes from each place of a text on, first words first.

    A word is a number that sorts as its bytes do; the last one overlaps the one before unless
    `width` is a multiple of eight.
    """
    words, span = text.astype(np.uint64), 1
    while span < WORD:
        words = (words[:-span] << np.uint64(8 * span)) | words[span:]
        span *= 2
    return [words[at:] for at in [*range(0, width - WORD, WORD), width - WORD]]


def sorted_suffixes(columns: Sequence[np.ndarray], starts: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The order of the first `counts` suffixes of each string, and where a suffix differs from the one before.

    columns: the words from each place on, as from `word_columns`. Suffixes are numbered
    string after string; those that agree in all columns are neighbours in any order.
    """
    ends = np.cumsum(counts)
    places = np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts - ends + counts, counts)
    words = columns[0][places]
    order = np.argsort(words)
    words = words[order]
    differs = np.ones(len(order), bool)
    differs[1:] = words[1:] != words[:-1]
    for column in columns[1:]:
        tied = np.flatnonzero(~(differs & np.append(differs[1:], True)))
        if len(tied) == 0:
            break
        group, words = np.cumsum(differs[tied]), column[places[order[tied]]]
        within = np.lexsort((words, group))
        order[tied], words = order[tied][within], words[within]
        differs[tied[1:]] = (group[1:] != group[:-1]) | (words[1:] != words[:-1])
    return order, differs
