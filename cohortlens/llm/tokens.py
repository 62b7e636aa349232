"""Byte-level BPE over whole texts, encoding each distinct piece of text once per worker.

The byte-level split pattern never joins characters across a single space or
line feed that stands between two other characters.  A text can therefore be
cut there, and its ids are the ids of the cuts put together.  Most cuts are
words that come again and again, so a worker looks them up in a dictionary
and gives only new ones to the tokenizer, many at a time.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Callable, Iterable, Iterator, Sequence
from typing import Any

import numpy as np

#: Pieces a worker remembers; about 200 bytes each.
CACHE_PIECES = 1_200_000
#: Marks that are split from a letter before them, so that a word is encoded once with and without them.
MARKS = tuple(",.;:!?")
#: Characters of text that are cut and looked up together.
SLICE_CHARS = 2_000_000
#: Pieces given to the tokenizer at once; its answers take far more memory than the values kept of them.
ENCODED_PIECES = 5_000

IDS = np.dtype("<u4")
_CUT_BETWEEN_WORDS = re.compile(r"(?<=\S)(?= \S)")
_workers: dict[int, Any] = {}


def new_tokenizer(definition: str):
    """The tokenizer of a tokenizer.json text; it works in the task's own thread, as tasks fill the machine already."""
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    from tokenizers import Tokenizer

    return Tokenizer.from_str(definition)


def load_tokenizer(definition: str):
    """The tokenizer of a tokenizer.json text, built once per process."""
    key = hash(definition)
    if key not in _workers:
        _workers[key] = new_tokenizer(definition)
    return _workers[key]


def cuts_at_spaces(definition: str) -> bool:
    """Whether texts can be cut at single spaces: a byte-level pre-tokenizer, no normalizer, plain added tokens."""
    d = json.loads(definition)
    pre = d.get("pre_tokenizer") or {}
    plain = all(
        not (t["lstrip"] or t["rstrip"] or t["single_word"] or re.search(r"\s", t["content"]))
        for t in d.get("added_tokens", [])
    )
    return pre.get("type") == "ByteLevel" and pre.get("use_regex", True) and not pre["add_prefix_space"] and not d["normalizer"] and plain


def cut(text: str) -> list[str]:
    """The text in pieces, cut before each space and around each line feed."""
    return text.replace(" ", "\0 ").replace("\n", "\0\n\0").split("\0")


def stands_alone(piece: str) -> bool:
    """Whether a piece made by `cut` is encoded alone as it is inside its text."""
    word = piece[1:] if piece[:1] == " " else piece
    return piece == "\n" or word.strip() == word != ""


def slices(texts: Iterable[str | None]) -> Iterator[list[str]]:
    """Texts in order, null as empty, in lists of about SLICE_CHARS characters."""
    part: list[str] = []
    size = 0
    for text in texts:
        part.append(text or "")
        size += len(part[-1])
        if size >= SLICE_CHARS:
            yield part
            part, size = [], 0
    if part:
        yield part


def ids_as_bytes(ids: Sequence[int] | np.ndarray) -> bytes:
    """Token ids as little-endian unsigned 32-bit numbers."""
    return np.asarray(ids, IDS).tobytes()


def line_feed_id(tokenizer) -> int:
    """The id of a line feed, or -1 where it has not exactly one."""
    ids = tokenizer.encode("\n", add_special_tokens=False).ids
    return ids[0] if len(ids) == 1 else -1


def ids_of_words(tokenizer, words: list[str], line_feed: int) -> tuple[np.ndarray, np.ndarray]:
    """Ids of all words one after the other, and how many each word has.

    The words stand alone and are no line feeds.  They are given to the
    tokenizer as the lines of a few texts, which takes less time and memory
    than a text for each.
    """
    flat, counts = [np.zeros(0, "<u4")], [np.zeros(0, np.int64)]
    for i in range(0, len(words), ENCODED_PIECES):
        part = words[i : i + ENCODED_PIECES]
        ids = np.array(tokenizer.encode_batch_fast(["\n".join(part)], add_special_tokens=False)[0].ids, dtype="<u4")
        ends = np.flatnonzero(ids == line_feed)
        if len(ends) == len(part) - 1:
            flat.append(np.delete(ids, ends))
            counts.append(np.diff(np.concatenate([[-1], ends, [len(ids)]])) - 1)
        else:
            each = [e.ids for e in tokenizer.encode_batch_fast(part, add_special_tokens=False)]
            flat.append(np.array([i for ids in each for i in ids], dtype="<u4"))
            counts.append(np.array([len(ids) for ids in each]))
    return np.concatenate(flat), np.concatenate(counts)


class PieceTable:
    """Values of text pieces (their token count or ids), with whole texts folded from them.

    `value` turns a piece's ids into the value kept, `fold` joins the values of
    a text's pieces.  `frequent` holds values known beforehand; they stay when
    the cache is full and starts anew.
    """

    def __init__(self, definition: str, value: Callable, fold: Callable, frequent: dict[str, Any] | None = None):
        self.tokenizer = load_tokenizer(definition)
        self.whole = not cuts_at_spaces(definition)
        self.value, self.fold = value, fold
        self.frequent = frequent or {}
        self.known = dict(self.frequent)
        self.line_feed = line_feed_id(self.tokenizer)

    def encode(self, pieces: list[str]) -> list:
        portions = (pieces[i : i + ENCODED_PIECES] for i in range(0, len(pieces), ENCODED_PIECES))
        return [self.value(e.ids) for part in portions for e in self.tokenizer.encode_batch_fast(part, add_special_tokens=False)]

    def encode_words(self, words: list[str]) -> Iterator:
        """Values of pieces that stand alone and are no line feeds."""
        ids, counts = ids_of_words(self.tokenizer, words, self.line_feed)
        ends = np.cumsum(counts).tolist()
        return (self.value(ids[start:end]) for start, end in zip([0, *ends], ends))

    def _learn(self, parts: list[list[str]]) -> None:
        if len(self.known) > CACHE_PIECES:
            self.known = dict(self.frequent)
        new = set().union(*parts).difference(self.known)
        marked = [p for p in new if p.endswith(MARKS) and p[-2:-1].isalpha() and stands_alone(p)]
        new.difference_update(marked)
        new.update({p[:-1] for p in marked}.difference(self.known))
        new.update(set(MARKS).difference(self.known))
        if "\n" in new:
            new.remove("\n")
            self.known["\n"] = self.encode(["\n"])[0]
        alone = [p for p in new if stands_alone(p)]
        self.known.update(dict.fromkeys(new))  # None: the text needs the careful cut
        self.known.update(zip(alone, self.encode_words(alone)))
        self.known.update((p, self.fold([self.known[p[:-1]], self.known[p[-1]]])) for p in marked)

    def fold_texts(self, texts: list[str]) -> list:
        """One folded value per text."""
        if self.whole:
            return [self.fold([v]) for v in self.encode(texts)]
        parts = [cut(t) for t in texts]
        self._learn(parts)
        look_up, out = self.known.__getitem__, []
        for text, part in zip(texts, parts):
            try:
                if "\0" in text:
                    raise TypeError
                out.append(self.fold(map(look_up, part)))
            except TypeError:
                # white space in a row, at an end or of another kind: cut only where a lone space parts two words
                out.append(self.fold(self.encode(_CUT_BETWEEN_WORDS.split(text))))
        return out


def worker_table(definition: str, value: Callable, fold: Callable, frequent: dict[str, Any] | None = None) -> PieceTable:
    """The process's piece table for a tokenizer and kind of value, kept from task to task."""
    key = hash((definition, value.__name__))
    if key not in _workers:
        _workers[key] = PieceTable(definition, value, fold, frequent)
    return _workers[key]
