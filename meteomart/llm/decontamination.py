"""Find passages of benchmark items in documents, also where words were changed.

A passage leaks when its edit distance to an item, counted in words, is at most a given share of
the item's length.  The CGK embedding turns edit distance into Hamming distance: two texts are
read by the same random walk, which at each step writes the current word down and, by a coin
tossed for that word and step, stays on it or moves on.  After an edit the two walks soon meet
again.  Items and all windows of the documents are embedded with the same coins, and a window is a
candidate for the items that wrote down the same words at a few sampled steps.  Independent
rounds, each with its own coins and samples, are repeated until a target share of the leaks at
the threshold is found.  Candidates are then checked by their exact edit distance.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import repeat

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meteomart.llm.shipping import ship_package
from meteomart.llm.words import words

_SAMPLES = 4  # steps per round
_LEAST_WORDS = 5  # of an item that may be edited; shorter ones are searched as they are
_CHUNK = 1 << 17  # words embedded at once


@dataclass
class Round:
    """One embedding: ``coins`` has a bit per word and step; ``keys`` the items by the words
    they wrote at the sampled steps."""

    coins: np.ndarray  # (steps, words) of 0 and 1
    samples: list[int]
    prefixes: list[np.ndarray]  # per sample: sorted keys of the items so far
    keys: np.ndarray
    items: np.ndarray
    offsets: np.ndarray  # where in the item the embedded window starts


class BenchmarkIndex:
    """Embeddings of all items; its size depends on the benchmark alone."""

    def __init__(self, items: list[tuple[int, str]], share: float, recall: float, seed: int = 0):
        every = [(i, w) for i, t in items if (w := words(t))]
        kept = [(i, w) for i, w in every if len(w) >= _LEAST_WORDS]
        short = [(i, w) for i, w in every if len(w) < _LEAST_WORDS]
        self.ids = [i for i, _ in kept + short]
        self.lengths = [len(w) for _, w in kept + short]
        self.vocabulary = {w: n for n, w in enumerate(dict.fromkeys(x for _, ws in every for x in ws), 1)}
        self.short: dict[int, dict[tuple[int, ...], list[int]]] = {}  # items by length and words
        for n, (_, ws) in enumerate(short, len(kept)):
            self.short.setdefault(len(ws), {}).setdefault(tuple(self.vocabulary[w] for w in ws), []).append(n)
        self.items = [np.array([self.vocabulary[w] for w in ws], np.int32) for _, ws in kept]
        self.share = share
        self.rounds: list[Round] = []
        if not kept:
            return
        rng = np.random.default_rng(seed)
        probes = self._edited(rng)
        missed = np.ones(len(probes), bool)
        # Rounds are added until the share of edited items that any of them finds is high enough.
        while len(self.rounds) < 64 and (len(self.rounds) < 2 or 1 - missed.mean() < recall):
            one = self._round(rng)
            self.rounds.append(one)
            for n, (item, text) in enumerate(probes):
                if missed[n]:
                    missed[n] = item not in self._matches(one, np.pad(text, (0, 64)))[1]

    def _edited(self, rng: np.random.Generator, copies: int = 400) -> list[tuple[int, np.ndarray]]:
        """Items, each at least once, with as many random word edits as still count as a leak."""
        out = []
        for n in range(max(copies, len(self.items))):
            item = n % len(self.items)
            text = self.items[item].tolist()
            for _ in range(int(self.share * len(text))):
                at, kind = int(rng.integers(len(text))), rng.integers(3)
                text[at:at + (kind != 0)] = [] if kind == 1 else [0]
            out.append((item, np.array(text, np.int32)))
        return out

    def _round(self, rng: np.random.Generator) -> Round:
        steps = 2 * min(map(len, self.items))
        samples = sorted(rng.choice(min(steps, 12), _SAMPLES, replace=False).tolist())
        coins = rng.integers(0, 2, (samples[-1] + 1, len(self.vocabulary) + 1), np.uint8)
        # Items are entered at a random place, so that each round samples another part of them.
        place = rng.random()
        offsets = np.array([int(place * max(0, len(i) - samples[-1] - 1)) for i in self.items])
        firsts = np.cumsum([0, *(len(i) + samples[-1] + 1 for i in self.items)])[:-1]
        text = np.concatenate([np.pad(i, (0, samples[-1] + 1)) for i in self.items])
        at, keys, prefixes = firsts + offsets, np.zeros(len(self.items), np.int64), []
        for step in range(samples[-1] + 1):
            if step in samples:
                keys = keys * (len(self.vocabulary) + 1) + text[at]
                prefixes.append(np.unique(keys))
            at = at + coins[step, text[at]]
        order = np.argsort(keys, kind="stable")
        return Round(coins, samples, prefixes, keys[order], order, offsets)

    def _matches(self, one: Round, text: np.ndarray) -> np.ndarray:
        """Windows that agree with an item at all samples: where they start, the item, and where
        the item's own first word would be.

        A window is given up at the first sample at which no item agrees with it.
        """
        start = np.arange(max(0, len(text) - len(one.coins)), dtype=np.int32)
        at, keys, level = start.copy(), np.zeros(len(start), np.int64), 0
        for step, coin in enumerate(one.coins):
            word = text[at]
            if step in one.samples:
                keys = keys * (len(self.vocabulary) + 1) + word
                known = one.prefixes[level]
                if level:
                    hit = known[np.minimum(np.searchsorted(known, keys), len(known) - 1)] == keys
                else:
                    mask = np.zeros(len(self.vocabulary) + 1, bool)
                    mask[known] = True
                    mask[0] = False
                    hit = mask[word]
                at, start, keys, word, level = at[hit], start[hit], keys[hit], word[hit], level + 1
            at = at + coin[word]
        first, end = np.searchsorted(one.keys, keys), np.searchsorted(one.keys, keys, "right")
        times = end - first
        rank = np.arange(int(times.sum())) - np.repeat(np.cumsum(times) - times, times)
        items = one.items[np.repeat(first, times) + rank]
        return np.stack((np.repeat(start, times), items, np.repeat(start, times) - one.offsets[items]))

    def _exact(self, text: np.ndarray, ends: np.ndarray) -> dict[tuple[int, int], tuple[int, int]]:
        """Where each short item first occurs unchanged, by document and item."""
        found: dict[tuple[int, int], tuple[int, int]] = {}
        for size, items in self.short.items():
            wanted = np.array(list(items), np.int32)
            at = np.arange(max(0, len(text) - size + 1))
            for n in range(size):
                at = at[np.isin(text[at + n], wanted[:, n])]
            if len(at):
                doc = np.searchsorted(ends, at)
                rows = np.column_stack((doc, *(text[at + n] for n in range(size))))
                different, first = np.unique(rows, axis=0, return_index=True)
                for (doc, *held), start in zip(different.tolist(), at[first].tolist()):
                    for item in items.get(tuple(held), ()):
                        found[doc, item] = (0, start - (int(ends[doc - 1]) + 1 if doc else 0))
        return found

    def leaks(self, text: np.ndarray) -> dict[tuple[int, int], tuple[int, int]]:
        """For a run of documents as word numbers, separated by -1: the least edit distance and
        where its window starts, by document and item."""
        ends = np.flatnonzero(text == -1)
        clean = np.where(text == -1, 0, text)
        found = self._exact(clean, ends)
        if not self.rounds or not len(ends):
            return found
        padded = np.pad(clean, (0, 64))
        at, item, first = np.concatenate([self._matches(one, padded) for one in self.rounds], axis=1)
        doc = np.searchsorted(ends, at)
        size = np.array([len(i) for i in self.items])[item]
        most = (self.share * size).astype(np.int64)
        # Windows that start within a few words of each other are checked as one.
        first = first // 8 * 8
        low = np.maximum(np.append(0, ends + 1)[doc], first - most)
        high = np.minimum(ends[doc], first + 8 + size + most)
        # Each item word that isn't there is an edit, so most words must be of the vocabulary.
        known = np.append(0, np.cumsum(clean > 0))
        likely = (high > low) & (known[high] - known[np.minimum(low, high)] >= size - most)
        for doc, item, a, b in np.unique(np.stack((doc, item, low, high))[:, likely], axis=1).T.tolist():
            wanted, begin = self.items[item], int(ends[doc - 1]) + 1 if doc else 0
            most = int(self.share * len(wanted))
            if len(set(wanted.tolist()).difference(clean[a:b].tolist())) > most:
                continue
            distance, start = edit_distance(wanted, clean[a:b])
            if distance <= most and (distance, a + start - begin) < found.get((doc, item), (most + 1, 0)):
                found[doc, item] = (distance, a + start - begin)
        return found


def edit_distance(item: np.ndarray, window: np.ndarray) -> tuple[int, int]:
    """Least number of word edits that turn ``item`` into some part of ``window``, and about
    where that part starts."""
    column = np.arange(len(window) + 1)
    last, shift = np.zeros(len(window) + 1, np.int64), column
    for n, word in enumerate(item, 1):
        now = np.minimum(last + 1, np.concatenate(([n], last[:-1] + (window != word))))
        last = np.minimum.accumulate(now - shift) + shift  # words of the window left out
    end = int(last.argmin())
    return int(last[end]), max(0, end - len(item))


def find_leaks(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text",
               item_col: str = "item_id", item_text_col: str = "text", share: float = 0.2,
               recall: float = 0.95) -> DataFrame:
    """``(id, item_id, distance, item_words, start_word)`` per document and benchmark item
    found in it.

    ``share`` is the greatest edit distance as a share of the item's words, ``recall`` the share
    of items edited that much at random that the rounds must find; exact copies are found in
    every round.  Case and punctuation don't count.  Items of fewer than 5 words are
    found where they occur unchanged.  In scripts without spaces, characters count as words.  Null and empty texts hold nothing.  The benchmark is read by the
    driver and sent to all tasks, so it must fit in memory; the documents aren't shuffled.
    """
    ship_package(docs.sparkSession)
    rows = benchmark.select(item_col, item_text_col).filter(F.col(item_text_col).isNotNull())
    index = BenchmarkIndex(sorted({tuple(r) for r in rows.dropna().collect()}), share, recall)
    shared = docs.sparkSession.sparkContext.broadcast(index)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        known = shared.value
        number = known.vocabulary.get
        for batch in batches:
            held, ids = [], []
            for n, (doc, text) in enumerate(zip(batch["id"].tolist(), batch["text"].tolist()), 1):
                found = words(text)
                held.extend(map(number, found, repeat(0)))
                held.append(-1)
                ids.append(doc)
                if len(held) >= _CHUNK or n == len(batch):
                    leaks = known.leaks(np.array(held, np.int32))
                    yield pd.DataFrame(
                        [(ids[d], known.ids[i], distance, known.lengths[i], start)
                         for (d, i), (distance, start) in leaks.items()],
                        columns=["id", "item", "distance", "item_words", "start_word"])
                    held, ids = [], []

    kinds = [docs.select(id_col).dtypes[0][1], benchmark.select(item_col).dtypes[0][1]]
    return (docs.select(docs[id_col].alias("id"), docs[text_col].alias("text"))
            .mapInPandas(run, f"id {kinds[0]}, item {kinds[1]}, distance int, item_words int, start_word int")
            .withColumnsRenamed({"id": id_col, "item": item_col}))
