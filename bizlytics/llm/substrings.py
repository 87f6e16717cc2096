"""Remove word sequences that also start earlier in the corpus, by suffix automata.

The passages that recur are dealt to reference shards by their content.  A shard builds one suffix
automaton of its passages, earliest first, and streams them through it: the matching statistics
tell for each word the longest earlier match, cut to the window's length.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from bizlytics.llm import repeats
from bizlytics.llm.arrow import slices, words
from bizlytics.llm.repeats import Passages

WIDTH = 20
LEAD = 8


class Automaton:
    """Suffix automaton of many word sequences that knows where each of their parts ended first."""

    def __init__(self) -> None:
        self.next: list[dict] = [{}]
        self.link, self.length, self.first = [-1], [0], [(0, 0)]

    def add(self, last: int, word: bytes, end: tuple) -> int:
        """Extend the sequence that ended in state ``last``."""
        steps, link, length = self.next, self.link, self.length
        known = steps[last].get(word)
        if known is not None:
            return known if length[known] == length[last] + 1 else self._clone(last, known, word)
        state = len(steps)
        steps.append({})
        length.append(length[last] + 1)
        self.first.append(end)
        link.append(0)
        at = last
        while at >= 0 and word not in steps[at]:
            steps[at][word] = state
            at = link[at]
        if at >= 0:
            known = steps[at][word]
            link[state] = known if length[known] == length[at] + 1 else self._clone(at, known, word)
        return state

    def _clone(self, at: int, known: int, word: bytes) -> int:
        steps, link = self.next, self.link
        copy = len(steps)
        steps.append(dict(steps[known]))
        self.length.append(self.length[at] + 1)
        self.first.append(self.first[known])
        link.append(link[known])
        link[known] = copy
        while at >= 0 and steps[at].get(word) == known:
            steps[at][word] = copy
            at = link[at]
        return copy


def earlier_start(passages: Passages, width: int, lead: int) -> np.ndarray:
    """Bit d: the window d words before the anchor also starts earlier in the corpus."""
    masks = np.zeros(len(passages.docs), np.int64)
    order = np.lexsort((passages.places, passages.docs))
    docs, starts, before = passages.docs.tolist(), (passages.places - passages.before).tolist(), passages.before.tolist()
    leads: dict[bytes, list[int]] = {}
    for i in order.tolist():
        leads.setdefault(b" ".join(passages.texts[i].split()[before[i] : before[i] + lead]), []).append(i)
    for group in leads.values():  # no window has twins outside its anchor's group
        if len(group) == 1:
            continue
        auto, seen = Automaton(), set()
        for i in group:
            sequence = passages.texts[i].split()
            content = before[i], b" ".join(sequence)
            if content in seen:  # every window of it stands in the earlier copy
                masks[i] = (1 << (width - lead + 1)) - 1
                continue
            seen.add(content)
            last = 0
            for j, word in enumerate(sequence):
                last = auto.add(last, word, (docs[i], starts[i] + j))
            masks[i] = _stream(auto, sequence, docs[i], starts[i], before[i], width)
    return masks


earlier_start.within = True  # an earlier start in the same document counts


def _stream(auto: Automaton, sequence: list[bytes], doc: int, start: int, before: int, width: int) -> int:
    """Mask of the windows of ``sequence`` whose first end in the automaton is an earlier one."""
    steps, link, length, first = auto.next, auto.link, auto.length, auto.first
    state, mask = 0, 0
    for j, word in enumerate(sequence):
        state = steps[state][word]
        while length[link[state]] >= width:  # only the last ``width`` words matter
            state = link[state]
        if j + 1 >= width and first[state] < (doc, start + j):
            ahead = before - (j + 1 - width)
            if ahead >= 0:
                mask |= 1 << ahead
    return mask


def remove_repeats(docs: DataFrame, width: int = WIDTH, text: str = "text", key: str = "doc_id", carry: list[str] | None = None) -> DataFrame:
    """One row per document: ``carry`` (``key`` by default), _text, and starts and ends of the bytes removed.

    A word goes when a window of ``width`` words that covers it also starts earlier: in a document
    with a smaller ``key``, or before it in the same one.  Words are runs of characters other than ASCII white
    space; spans reach from a word's first to the last removed word's last byte.  A null text is empty.
    """
    return repeats.mark(docs, repeats.as_words, earlier_start, width, min(LEAD, width), text, key, carry)


def kept_words(marked: DataFrame, key: str = "doc_id") -> DataFrame:
    """``key``, n_words, n_removed and kept_sha256 (of the words left, joined by one space)."""

    def digest(batches):
        for batch in batches:
            lows, highs = (batch.column(i).to_pylist() for i in (2, 3))
            done = 0
            for t in slices([batch]):
                starts, _ = words(t.data, t.bounds)
                cuts = np.searchsorted(starts, t.bounds)
                removed, hashes = [], []
                for i in range(len(t.ids)):
                    own, text = starts[cuts[i] : cuts[i + 1]] - t.bounds[i], t.text(i)
                    low, high = lows[done + i], highs[done + i]
                    removed.append(int((np.searchsorted(own, high) - np.searchsorted(own, low)).sum()) if low else 0)
                    rest = b" ".join(text[a:b] for a, b in zip([0, *high], [*low, len(text)]))
                    hashes.append(hashlib.sha256(b" ".join(rest.split())).hexdigest())
                yield pa.record_batch({"key": t.ids, "n_words": np.diff(cuts), "n_removed": pa.array(removed, pa.int64()), "kept_sha256": hashes})
                done += len(t.ids)

    kind = marked.schema[key].dataType.simpleString()
    return marked.select(key, "_text", "starts", "ends").mapInArrow(digest, f"key {kind}, n_words long, n_removed long, kept_sha256 string").withColumnRenamed("key", key)
