"""Languages of texts, word by word, with spans of mixed text.

A word's script leaves only the languages that are written in it.  Character
trigrams of labelled texts score the word for each of these.  Viterbi over the
scores, with a penalty for each change of language, then finds the most likely
language of every word, and so the spans of a text.  The model has every
trigram of every language, however rare, in sorted arrays of a few bytes a
row; texts are labelled where they are, without a shuffle.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlens.llm.tokens import slices

#: Scripts by ranges of code points.
SCRIPTS = {
    "latin": [(0x41, 0x24F), (0x1E00, 0x1EFF)],
    "greek": [(0x370, 0x3FF)],
    "cyrillic": [(0x400, 0x52F)],
    "hebrew": [(0x590, 0x5FF)],
    "arabic": [(0x600, 0x6FF)],
    "devanagari": [(0x900, 0x97F)],
    "thai": [(0xE00, 0xE7F)],
    "kana": [(0x3040, 0x30FF)],
    "han": [(0x4E00, 0x9FFF)],
    "hangul": [(0xAC00, 0xD7AF)],
}
#: Share of a language's letters from which on it counts as written in a script.
SCRIPT_SHARE = 0.01
#: Bits of a code point in a trigram's number.
POINT = 21
#: Natural logarithm of the odds against a change of language from one word to the next.
SWITCH = 10.0
#: The most that one word can say for a language over the average one.
WORD_LIMIT = 12.0
OTHER_SCRIPT = -100.0
#: Distinct words that a worker remembers, and that a training task counts before it turns them into trigrams.
CACHE_WORDS = 600_000
#: Texts with fewer words go by the sum of all evidence, and their score by how clear it is.
THIN_WORDS = 20
UNKNOWN = "und"


def letters(word: str) -> str:
    return word.lower() if word.isalpha() else "".join(filter(str.isalpha, word)).lower()


def trigrams(words: list[str]) -> np.ndarray:
    """Numbers of the trigrams around every letter of the words, which have a space on both sides."""
    points = np.frombuffer(f" {' '.join(words)} ".encode("utf-32-le"), dtype="<u4").astype(np.int64)
    numbers = points[:-2] << 2 * POINT | points[1:-1] << POINT | points[2:]
    return numbers[points[1:-1] != ord(" ")]


def script_of(letter: str) -> str:
    code = ord(letter)
    return next((name for name, ranges in SCRIPTS.items() if any(a <= code <= b for a, b in ranges)), "other")


def _count_trigrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    words: dict[str, Counter] = defaultdict(Counter)
    grams: dict[str, Counter] = defaultdict(Counter)

    def reduce_words() -> None:
        for lang, counts in words.items():
            spelled = [(own, n) for own, n in zip(map(letters, counts), counts.values()) if own]
            if spelled:
                times = np.repeat([n for _, n in spelled], [len(own) for own, _ in spelled])
                found, at = np.unique(trigrams([own for own, _ in spelled]), return_inverse=True)
                sums = np.bincount(at, weights=times).astype(np.int64)
                grams[lang].update(dict(zip(found.tolist(), sums.tolist())))
        words.clear()

    for batch in batches:
        for lang, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
            words[lang].update(text.split())
        if sum(map(len, words.values())) > CACHE_WORDS:
            reduce_words()
    reduce_words()
    rows = [(lang, gram, n) for lang, counts in grams.items() for gram, n in counts.items()]
    lang, gram, n = zip(*rows) if rows else ((), (), ())
    yield pa.RecordBatch.from_pydict({"lang": pa.array(lang, pa.string()), "gram": pa.array(gram, pa.int64()), "n": pa.array(n, pa.int64())})


class LanguageModel:
    """Trigram log-probabilities per language, and the scripts of each language."""

    def __init__(self, counts: pd.DataFrame):
        """counts has lang, gram (its number) and n, once for each pair of language and trigram."""
        of_row, langs = pd.factorize(counts["lang"], sort=True)
        self.langs = list(langs)
        order = np.argsort(counts["gram"].to_numpy(), kind="stable")
        gram, n = counts["gram"].to_numpy()[order], counts["n"].to_numpy()[order]
        self.lang = of_row[order].astype(np.int16)
        self.grams, first = np.unique(gram, return_index=True)
        self.first = np.append(first, len(gram))  # rows of each trigram
        # half a count is added to every pair; a row holds what its count says beyond that half
        self.gain = np.log(2 * n + 1).astype(np.float32)
        totals = np.bincount(self.lang, weights=n, minlength=len(langs)) + 0.5 * (len(self.grams) + 1)
        self.absent = np.log(0.5 / totals)
        middle, at = np.unique(gram >> POINT & (1 << POINT) - 1, return_inverse=True)
        names = [*SCRIPTS, "other"]
        script = np.array([names.index(script_of(chr(c))) for c in middle], dtype=np.int64)[at]
        own = np.bincount(script * len(langs) + self.lang, weights=n, minlength=len(names) * len(langs)).reshape(len(names), len(langs))
        self.written = dict(zip(names, own >= SCRIPT_SHARE * np.maximum(1, own.sum(axis=0))))

    def sums(self, words: list[str]) -> np.ndarray:
        """A row per word: the sum of its trigrams' log-probabilities in each language."""
        sizes = np.array([len(own) for own in words])  # a word has as many trigrams as letters
        grams, word = trigrams(words), np.repeat(np.arange(len(words)), sizes)
        at = np.minimum(np.searchsorted(self.grams, grams), len(self.grams) - 1)
        known = self.grams[at] == grams
        at, word = at[known], word[known]
        many = self.first[at + 1] - self.first[at]
        rows = np.repeat(self.first[at] - np.cumsum(many) + many, many) + np.arange(many.sum())
        cells = np.repeat(word, many) * len(self.langs) + self.lang[rows]
        gains = np.bincount(cells, weights=self.gain[rows], minlength=len(words) * len(self.langs))
        return gains.reshape(len(words), -1) + sizes[:, None] * self.absent

    def word_scores(self, words: list[str]) -> np.ndarray:
        """A row per word: its score for each language over the average of those written in its script."""
        out = np.zeros((len(words), len(self.langs)), dtype=np.float32)
        spelled = [(k, own) for k, own in enumerate(map(letters, words)) if own]
        if not spelled or not self.langs:
            return out
        score = self.sums([own for _, own in spelled])
        fits = np.array([self.written["latin" if own[0] < "\u0250" else script_of(own[0])] for _, own in spelled])
        some = fits.any(axis=1, keepdims=True)
        average = (score * fits).sum(axis=1, keepdims=True) / np.maximum(1, fits.sum(axis=1, keepdims=True))
        score = np.where(fits, np.clip(score - average, -WORD_LIMIT, WORD_LIMIT), OTHER_SCRIPT)
        out[[k for k, _ in spelled]] = np.where(some, score, 0.0)
        return out


def best_paths(scores: np.ndarray, starts: np.ndarray, lengths: np.ndarray, switch: float) -> np.ndarray:
    """Most likely language number of every word of many texts; their words follow one another in scores.

    The texts advance together, word by word, longest first.
    """
    order = np.argsort(-lengths, kind="stable")
    first, sizes = starts[order], lengths[order]
    longest = int(sizes[0]) if len(sizes) else 0
    active = np.searchsorted(-sizes, -np.arange(longest), side="left")  # texts longer than each position
    came_from = np.zeros(len(scores), dtype=np.int16)  # best language before each word
    changed = np.zeros(scores.shape, dtype=bool)
    value = np.zeros((len(sizes), scores.shape[1]))
    for at in range(longest):
        n = active[at]
        own, word = value[:n], first[:n] + at
        best = own.argmax(axis=1)
        top = own[np.arange(n), best][:, None] - switch
        came_from[word], changed[word] = best, own < top
        np.maximum(own, top, out=own)
        own += scores[word]
    path = np.zeros(len(scores), dtype=np.int16)
    state = value.argmax(axis=1)
    for at in range(longest - 1, -1, -1):
        n = active[at]
        word = first[:n] + at
        path[word] = state[:n]
        state[:n] = np.where(changed[word, state[:n]], came_from[word], state[:n])
    return path


class Labeller:
    """Labels texts with a model and remembers the scores of words."""

    def __init__(self, model: LanguageModel, switch: float):
        self.model, self.switch = model, switch
        self._forget()

    def _forget(self) -> None:
        self.known: dict[str, int] = {}
        self.table = np.zeros((0, len(self.model.langs)), dtype=np.float32)

    def label(self, texts: list[str]) -> list[tuple[str, float, str]]:
        """Language, score and spans (language:first word:end, joined by commas) of each text."""
        if len(self.known) > CACHE_WORDS:
            self._forget()
        parts = [t.split() for t in texts]
        new = list(set().union(*parts).difference(self.known))
        self.known.update(zip(new, range(len(self.known), len(self.known) + len(new))))
        self.table = np.concatenate([self.table, self.model.word_scores(new)])
        lengths = np.array([len(p) for p in parts], dtype=np.int64)
        starts = np.concatenate([[0], np.cumsum(lengths)[:-1]]).astype(np.int64)
        ids = np.fromiter((self.known[w] for p in parts for w in p), dtype=np.int64, count=int(lengths.sum()))
        scores = self.table[ids]
        path = best_paths(scores, starts, lengths, self.switch)
        telling = scores.any(axis=1)
        return [
            self._summary(text, scores[a : a + n], path[a : a + n], telling[a : a + n])
            for text, a, n in zip(texts, starts, lengths)
        ]

    def _summary(self, text: str, scores: np.ndarray, path: np.ndarray, telling: np.ndarray) -> tuple[str, float, str]:
        langs = self.model.langs
        if not langs or not any(map(str.isalpha, text)):
            return UNKNOWN, 0.0, ""
        words = np.bincount(path[telling], minlength=len(langs))
        total = scores.sum(axis=0, dtype=float)
        thin = len(scores) < THIN_WORDS or not telling.any()
        pick = int(total.argmax()) if thin else int(words.argmax())
        share = words[pick] / words.sum() if telling.any() else 1.0
        if thin:
            share *= 1 / np.exp(np.clip(total - total[pick], -50, 0)).sum()
        cuts = np.concatenate([[0], np.flatnonzero(np.diff(path)) + 1, [len(path)]])
        spans = ",".join(f"{langs[path[a]]}:{a}:{b}" for a, b in zip(cuts[:-1], cuts[1:]))
        return langs[pick], float(share), spans


def train_languages(labelled: DataFrame, text_col: str = "text", lang_col: str = "lang") -> LanguageModel:
    """Trigram counts of all labelled texts, added up in tasks first; rows with a null text or label are left out."""
    rows = labelled.select(F.col(lang_col).cast("string").alias("lang"), F.col(text_col).cast("string").alias("text")).dropna()
    counts = rows.mapInArrow(_count_trigrams, "lang string, gram long, n long").groupBy("lang", "gram").agg(F.sum("n").alias("n"))
    return LanguageModel(counts.toArrow().to_pandas())


def identify_languages(docs: DataFrame, model: LanguageModel, text_col: str = "text", switch: float = SWITCH) -> DataFrame:
    """docs with lang_pred, score (0 to 1) and lang_spans.

    lang_pred is the language of most words; score is their share, lowered
    where the evidence is thin.  A text that is null or has no letter is
    "und" with score 0 and no spans.  Spans are language:first word:end.
    Repeated rows are labelled alike, an empty table gives an empty table,
    and input columns named like a result are replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("lang_pred string, score double, lang_spans string")
    def label(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        labeller = Labeller(shared.value, switch)
        for texts in batches:
            rows = [row for part in slices(texts) for row in labeller.label(part)]
            yield pd.DataFrame(rows, columns=["lang_pred", "score", "lang_spans"])

    found = F.col("_language")
    labelled = docs.withColumn("_language", label(F.coalesce(F.col(text_col).cast("string"), F.lit(""))))
    return labelled.withColumns({n: found[n] for n in ("lang_pred", "score", "lang_spans")}).drop("_language")
