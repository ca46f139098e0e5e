"""Token ids of whole texts, with each distinct word encoded once per worker.

A text is cut before single spaces, where the pre-tokenizers of the supported
vocabularies always cut too, so the ids of the pieces are the ids of the text.
Natural text repeats its words, and the tokenizer sees each of them once.
"""

from __future__ import annotations

import os
import re
from collections.abc import Sequence
from itertools import chain

import numpy as np
import regex
from tokenizers import Tokenizer

_MAX_WORDS = 1_000_000  # known pieces per worker, about 400 bytes each; then the less used ones are forgotten
_MAX_PIECE = 200  # characters; longer pieces are encoded without being kept
_AMBIGUOUS = re.compile(r"\s \s")
# Inside a piece, tokens end between a letter and punctuation and around a single newline.
_MARKS = frozenset(",.;:!?")  # each a token of its own after a letter and before a space
# Some vocabularies take letters, digits and marks apart and drop the white space between them.
_APART = r'[\\p{L}]+|[\\p{N}]|[^\\s\\p{L}\\p{N}]+"},"behavior":"Removed","invert":true'
_MARK = r"[^\s0-9A-Za-z\xaa\xb2\xb3\xb5\xb9\xba\xbc-\xbe\xc0-\xd6\xd8-\xf6\xf8-\xff']"
# A whole run of marks.  One that touches an apostrophe stays where it is, as "'s" is a token.
_MARK_RUN = re.compile(rf"{_MARK}(?<!{_MARK}{_MARK})(?<!'{_MARK}){_MARK}*+(?!')")
_SEPARATORS = re.compile("[\x1c-\x1f]")  # white space for Python alone
_WORD_END = "</w>"  # ends the last token of each word
_CUTS = regex.compile(r"(?<=\p{L})(?=[^\s\p{L}\p{N}\p{M}]|\n)|(?<=\S\n)(?=\p{L})")


class _Words(dict):
    """Numbers pieces in the order in which they are first looked up.

    A text stands for itself with a space before it, a tuple holding a text for that text.
    """

    def __init__(self):
        super().__init__()
        self.new: list = []

    def __missing__(self, piece):
        self[piece] = n = len(self)
        self.new.append(piece)
        return n


def _text(piece: str | tuple[str]) -> str:
    return piece[0] if type(piece) is tuple else " " + piece


class TextEncoder:
    """Encodes texts with a ``tokenizers`` vocabulary given as its JSON text.

    Strings of special tokens inside a text get the ids of these tokens, as the library does by
    itself; none are added.  Null texts have no ids.
    """

    def __init__(self, vocabulary: str, max_words: int = _MAX_WORDS):
        self._max_words = max_words
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs a task per core
        self._tokenizer = Tokenizer.from_str(vocabulary)
        self._special = [t.content for t in self._tokenizer.get_added_tokens_decoder().values()]
        # A vocabulary without capitals has the same ids for a word in either case.
        self._lowers = '"Lowercase"' in vocabulary
        self._apart = self._lowers and _APART in vocabulary
        known = self._tokenizer.get_vocab()
        self._last = np.zeros(max(known.values(), default=0) + 1, bool)
        self._last[[i for token, i in known.items() if token.endswith(_WORD_END)]] = True
        self._words, self._used = _Words(), 0
        self._ids = np.empty(1 << 16, np.uint32)
        self._starts = np.zeros(1 << 16, np.int64)
        self._sizes = np.zeros(1 << 16, np.int64)
        self._uses = np.zeros(1 << 16, np.int64)

    def _forget(self) -> None:
        """Keep the pieces that were used most, at most half of what may be known."""
        uses, least = self._uses[:len(self._words)], 1
        while np.count_nonzero(uses > least) > self._max_words // 2:
            least *= 2
        often = np.flatnonzero(uses > least)
        ids, sizes, pieces = self._join(often), self._sizes[often], list(self._words)
        self._words, self._used = _Words(), 0
        self._words.update((pieces[n], i) for i, n in enumerate(often.tolist()))
        self._uses[:] = 0
        self._keep(np.arange(len(often)), ids, sizes)

    def _keep(self, numbers: Sequence[int], ids: np.ndarray, sizes: np.ndarray) -> None:
        """Store the ids of some pieces, given one after another."""
        end = self._used + len(ids)
        self._ids = _grown(self._ids, end)
        self._ids[self._used:end] = ids
        self._starts[numbers] = self._used + np.cumsum(sizes) - sizes
        self._sizes[numbers] = sizes
        self._used = end

    def _word(self, letters: str) -> int:
        """The number under which a word of letters is encoded."""
        return self._words[letters.lower() if self._lowers and letters.isascii() else letters]

    def _learn(self) -> None:
        """Encode the pieces that were looked up for the first time."""
        new, base = self._words.new, len(self._words) - len(self._words.new)
        words, single, joined, parts, counts = [], [], [], [], []
        for number, piece in enumerate(new[:], base):
            if type(piece) is str and piece.isalpha():
                word = self._word(piece)
                if word == number:
                    words.append(number)
                else:
                    joined.append(number)
                    parts.append(word)
                    counts.append(1)
                continue
            if type(piece) is str and piece and piece[-1] in _MARKS and piece[:-1].isalpha():
                joined.append(number)
                parts += (self._word(piece[:-1]), self._words[piece[-1:],])
                counts.append(2)
                continue
            cut = _CUTS.split(_text(piece))
            if len(cut) == 1:
                single.append(number)
            else:
                joined.append(number)
                parts += [self._words[(p,)] if p[0] != " " else self._word(p[1:]) for p in cut]
                counts.append(len(cut))
        for number in range(base + len(words) + len(single) + len(joined), len(self._words)):
            piece = new[number - base]
            (words if type(piece) is str and piece.isalpha() else single).append(number)
        self._starts = _grown(self._starts, len(self._words))
        self._sizes = _grown(self._sizes, len(self._words))
        self._uses = _grown(self._uses, len(self._words))
        single += self._learn_words(words, new, base)
        for at in range(0, len(single), 8192):
            numbers = single[at:at + 8192]
            ids = [e.ids for e in self._tokenizer.encode_batch_fast(
                [_text(new[n - base]) for n in numbers], add_special_tokens=False)]
            self._keep(numbers, np.fromiter(chain.from_iterable(ids), np.uint32),
                       np.fromiter(map(len, ids), np.int64, len(ids)))
        if joined:
            firsts = np.cumsum(counts) - counts
            self._keep(joined, self._join(np.array(parts)), np.add.reduceat(self._sizes[parts], firsts))
            self._uses[:len(self._words)] += np.bincount(parts, minlength=len(self._words))
        new.clear()

    def _learn_words(self, numbers: list[int], new: list, base: int) -> list[int]:
        """Encode words of letters, many in one text, where their last tokens tell them apart.

        Returns the numbers of those for which that can't be done.
        """
        if not self._apart:
            return numbers
        left = []
        for at in range(0, len(numbers), 8192):
            some = numbers[at:at + 8192]
            texts = [" ".join([new[n - base] for n in some[i:i + 64]]) for i in range(0, len(some), 64)]
            found = self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)
            ids = np.fromiter(chain.from_iterable(e.ids for e in found), np.uint32)
            ends = np.flatnonzero(self._last[ids]) + 1
            if len(ends) == len(some):
                self._keep(some, ids, np.diff(ends, prepend=0))
            else:  # letters that the vocabulary takes for letter and mark
                left += some
        return left

    def _pieces(self, text: str) -> list | None:
        """The text's pieces; None if it has to be encoded as a whole."""
        if self._apart and _is_latin(text):
            return _MARK_RUN.sub(r" \g<0> ", text.lower()).split()
        if _AMBIGUOUS.search(text):
            return None
        pieces = text.split(" ")
        pieces[0] = (pieces[0],)  # has no space before it
        return pieces

    def encode(self, texts: Sequence[str | None]) -> list[np.ndarray]:
        """The ids of each text as unsigned 32-bit integers."""
        if len(self._words) > self._max_words:
            self._forget()
        numbers: list[np.ndarray | None] = []
        for text in texts:
            pieces = self._pieces(text) if text and not any(s in text for s in self._special) else None
            if pieces is None or len(pieces) < len(text) // _MAX_PIECE:
                numbers.append(None)
                continue
            numbers.append(np.fromiter(map(self._words.__getitem__, pieces), np.int64, len(pieces)))
        self._learn()
        for n in filter(lambda n: n is not None, numbers):
            self._uses[n] += 1  # once a text
        return [self._join(n) if n is not None else self._whole(t) for n, t in zip(numbers, texts)]

    def _whole(self, text: str | None) -> np.ndarray:
        if not text:
            return np.empty(0, np.uint32)
        return np.array(self._tokenizer.encode(text, add_special_tokens=False).ids, np.uint32)

    def _join(self, numbers: np.ndarray) -> np.ndarray:
        starts, sizes = self._starts[numbers], self._sizes[numbers]
        before = np.cumsum(sizes) - sizes
        return self._ids[np.repeat(starts - before, sizes) + np.arange(int(sizes.sum()))]


def _is_latin(text: str) -> bool:
    """Whether each character is one of the first 256, which have no composed forms, and white space is plain."""
    try:
        text.encode("latin-1")
    except UnicodeEncodeError:
        return False
    return not _SEPARATORS.search(text)


def _grown(array: np.ndarray, size: int) -> np.ndarray:
    """The array, or a copy with room for ``size`` items."""
    if size <= len(array):
        return array
    out = np.zeros(max(size, 2 * len(array)), array.dtype)
    out[:len(array)] = array
    return out


_ENCODERS: dict[int, TextEncoder] = {}


def encoder_for(vocabulary: str, max_words: int = _MAX_WORDS) -> TextEncoder:
    """The worker's encoder for a vocabulary, kept over tasks."""
    key = hash((vocabulary, max_words))
    if key not in _ENCODERS:
        _ENCODERS.clear()
        _ENCODERS[key] = TextEncoder(vocabulary, max_words)
    return _ENCODERS[key]


def read_vocabulary(name: str, folder: str | None = None) -> str:
    """A tokenizer file's text, read by the driver so that executors need no copy.

    ``folder`` defaults to the environment variable TOKENIZER_DIR.
    """
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as f:
        return f.read()
