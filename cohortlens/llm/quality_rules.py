"""Text quality by weak supervision: rules vote, and their reliability is learnt from how they agree.

Every rule says good, bad or nothing about a text.  Expectation-maximisation
over the counts of vote patterns estimates how often each rule gives each
vote on good and on bad texts; no labels are needed.  A text's posterior
probability of being good then follows from its votes.  The corpus is read
twice, once to count patterns and once to judge, and nothing but those
counts is shuffled.  Everything is Spark SQL.
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WHITE_SPACE = r"[ \t\n\x0B\f\r]+"
NO_WHITE_SPACE = r"[^ \t\n\x0B\f\r]"
NOT_SYMBOLS = r"[^#*$%&|<>]+"
WINDOW = 5

#: Measures of a text: those of `text_measures`, and how often its capitals outnumber other characters.
MEASURES = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]

GOOD, BAD, NONE = 1, -1, 0
ROUNDS = 25


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """body(value), with value computed once however often body uses it."""
    return F.transform(F.array(value), body)[0]


def text_words(text: Column) -> Column:
    """Runs of characters other than ASCII white space; none for null."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), WHITE_SPACE), "")


def repeated_lines(text: Column) -> Column:
    """Lines that have a word and equal an earlier line."""
    lines = F.filter(F.split(F.coalesce(text, F.lit("")), "\n"), lambda line: line.rlike(NO_WHITE_SPACE))
    return let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x)))


def repeated_words(words: Column) -> Column:
    """Words inside windows of five words that the text has twice or more, the first one included."""
    starts = F.when(F.size(words) >= WINDOW, F.sequence(F.lit(0), F.size(words) - WINDOW))
    hashes = F.transform(starts, lambda i: F.xxhash64(*[F.get(words, i + k) for k in range(WINDOW)]))

    def covered(windows: Column) -> Column:
        ordered = F.sort_array(F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        twice = let(
            ordered,
            lambda s: F.filter(
                s, lambda x, k: (x["h"] == F.get(s, k + 1)["h"]) | ((k > 0) & (x["h"] == F.get(s, k - 1)["h"]))
            ),
        )
        places = F.sort_array(F.transform(twice, lambda x: x["i"]))
        return let(places, lambda p: F.aggregate(
            F.transform(p, lambda at, k: F.least(F.lit(WINDOW), F.coalesce(F.get(p, k + 1) - at, F.lit(WINDOW)))),
            F.lit(0), lambda total, n: total + n,
        ))

    counted = let(hashes, lambda h: F.when(F.size(F.array_distinct(h)) < F.size(h), covered(h)))
    return F.coalesce(counted, F.lit(0))


def text_measures(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """docs with the MEASURES and n_capitals of the text, all 0 for a null or empty text."""
    text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    of_words = let(
        text_words(text),
        lambda words: F.struct(
            F.size(words).alias("n_words"),
            F.length(F.array_join(words, "")).alias("word_chars"),
            repeated_words(words).alias("n_repeat_words"),
        ),
    )
    found = F.col("_of_words")
    return docs.withColumn("_of_words", of_words).withColumns(
        {
            "n_words": found["n_words"].cast("long"),
            "word_chars": found["word_chars"].cast("long"),
            "n_symbols": F.length(F.regexp_replace(text, NOT_SYMBOLS, "")).cast("long"),
            "n_dup_lines": repeated_lines(text).cast("long"),
            "n_repeat_words": found["n_repeat_words"].cast("long"),
            "n_capitals": F.length(F.regexp_replace(text, r"\P{Lu}+", "")).cast("long"),
        }
    ).drop("_of_words")


def base_failed() -> Column:
    """Fewer than ten words, or over a fifth of them in repeated windows."""
    return (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))


def rule_votes() -> Column:
    """Votes on a text's measures: above the upper limit bad, up to the lower one good, between them none."""
    words = F.greatest(F.col("n_words"), F.lit(1))
    limits = [
        (F.col("n_symbols") / words, 0.02, 0.25),
        (F.col("n_capitals") / F.greatest(F.col("word_chars"), F.lit(1)), 0.15, 0.4),
        (F.col("n_repeat_words") / words, 0.05, 0.15),
        (F.col("n_dup_lines") / words, 0.005, 0.03),
        (F.abs(F.col("word_chars") / words - 6), 3.0, 6.0),
        (10 / words, 0.5, 1.0),
    ]
    return F.array(*[F.when(x > bad, BAD).when(x <= good, GOOD).otherwise(NONE) for x, good, bad in limits])


N_RULES = 6


#: A rule's accuracy on good texts is at least this; one that condemns more of them is not worth having.
LEAST_TRUST = 0.998


class RuleModel:
    """Share of good texts, and each rule's accuracy on the good and on the bad texts that it votes on."""

    def __init__(self, share: float, on_good: list[float], on_bad: list[float]):
        self.share, self.on_good, self.on_bad = share, on_good, on_bad

    def posterior(self, votes: Column) -> Column:
        """Probability that a text with these votes is good; an abstention changes nothing."""
        odds = F.lit(math.log(self.share / (1 - self.share)))
        for j, (good, bad) in enumerate(zip(self.on_good, self.on_bad)):
            odds = odds + (
                F.when(votes[j] == GOOD, math.log(good / (1 - bad))).when(votes[j] == BAD, math.log((1 - good) / bad)).otherwise(0.0)
            )
        return 1 / (1 + F.exp(-odds))


def fit_rules(patterns: DataFrame, rounds: int = ROUNDS) -> RuleModel:
    """Expectation-maximisation over vote patterns (votes, n); there are at most 3 to the number of rules.

    It starts from the view that a text with any bad vote is bad.  Every
    round is one aggregate that returns a row of sums.
    """
    votes, n = F.col("votes"), F.col("n")
    is_good = F.when(F.array_contains(votes, BAD), 0.01).otherwise(0.99)
    share = 0.5
    for _ in range(rounds):
        sums = [F.sum(n * is_good).alias("good"), F.sum(n).alias("all")]
        for j in range(N_RULES):
            for vote, name in ((GOOD, "up"), (BAD, "down")):
                voted = F.when(votes[j] == vote, n).otherwise(0)
                sums += [F.sum(voted * is_good).alias(f"good_{name}{j}"), F.sum(voted * (1 - is_good)).alias(f"bad_{name}{j}")]
        row = {k: float(v or 0) for k, v in patterns.agg(*sums).first().asDict().items()}

        def accuracy(right: str, wrong: str) -> float:
            # a text of each kind is added, so that no chance is 0 or 1
            return (row[right] + 1) / (row[right] + row[wrong] + 2)

        model = RuleModel(
            (row["good"] + 1) / (row["all"] + 2),
            [max(LEAST_TRUST, accuracy(f"good_up{j}", f"good_down{j}")) for j in range(N_RULES)],
            [accuracy(f"bad_down{j}", f"bad_up{j}") for j in range(N_RULES)],
        )
        if abs(model.share - share) < 1e-6:
            break
        share, is_good = model.share, model.posterior(votes)
    return model


def judge_quality(docs: DataFrame, text_col: str = "text", threshold: float = 0.5) -> DataFrame:
    """docs with the MEASURES, base_failed, quality (posterior probability of a good text) and kept.

    A text is kept when it passes the base rules and its quality reaches the
    threshold.  A null or empty text has no words and fails.  Repeated rows
    are judged alike, an empty table gives an empty table, and input columns
    named like a result are replaced.
    """
    votes = F.when(~base_failed(), rule_votes()).alias("votes")
    patterns = text_measures(docs.select(text_col), text_col).groupBy(votes).agg(F.count("*").alias("n"))
    model = fit_rules(patterns.coalesce(1).checkpoint().where("votes is not null"))
    judged = text_measures(docs, text_col).withColumns(
        {"base_failed": base_failed(), "quality": model.posterior(rule_votes())}
    )
    return judged.withColumn("kept", ~F.col("base_failed") & (F.col("quality") >= threshold)).drop("n_capitals")
