"""Quality filtering by weak supervision over heuristic rules.

Each rule looks at one statistic of a text and votes that it is good, votes
that it is bad, or abstains. No rule is trusted as such: expectation
maximisation over all documents estimates how often each rule is right, and a
document is judged by the posterior probability that it is good, given all of
its votes. One rule alone need not reject a text that the others accept.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pushrpm.llm.text_columns import WORD_CHARACTER, count_of, let, words

SYMBOLS = "#*$%&|<>"
MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
GOOD, BAD, ABSTAIN = 1, -1, 0


@dataclass(frozen=True)
class Rule:
    """A statistic with the bounds up to which it speaks for, and from which it speaks against, a text."""

    name: str
    statistic: Column
    good_to: float
    bad_from: float

    def vote(self) -> Column:
        return (F.when(self.statistic <= self.good_to, GOOD)
                .when(self.statistic >= self.bad_from, BAD).otherwise(ABSTAIN))


def _per(count: str, total: str) -> Column:
    return F.col(count) / F.greatest(F.col(total), F.lit(1))


def default_rules() -> list[Rule]:
    mean_length = _per("word_chars", "n_words")
    return [
        Rule("symbols per word", _per("n_symbols", "n_words"), 0.1, 0.4),
        Rule("repeated lines", _per("n_dup_lines", "n_lines"), 0.35, 0.6),
        Rule("repeated phrases", _per("n_repeat_words", "n_words"), 0.2, 0.4),
        Rule("capital letters", _per("n_capitals", "word_chars"), 0.15, 0.4),
        Rule("exclamation marks", _per("n_exclamations", "n_words"), 0.05, 0.3),
        Rule("word length", F.abs(mean_length - 6.5), 3.5, 6.0),
    ]


def _repeated_words(text_words: Column) -> Column:
    """How many words lie in a run of three words that the text has twice or more.

    Most texts repeat no window at all, which a distinct count tells. In the
    others the windows are sorted by hash, so that equal ones are neighbours.
    The start positions of those with an equal neighbour are then put in
    order, and each adds the words, three at most, up to the next one.
    """
    def windows(hashes: Column) -> Column:
        return F.transform(
            F.slice(hashes, 1, F.greatest(F.size(hashes) - 2, F.lit(0))),
            lambda h, i: F.xxhash64(h, F.get(hashes, i + 1), F.get(hashes, i + 2)))

    def starts(found: Column) -> Column:
        placed = F.transform(found, lambda h, i: F.struct(h.alias("window"), i.alias("start")))
        return let(F.sort_array(placed), lambda ordered: F.array_sort(F.transform(
            F.filter(ordered, lambda x, i: (x["window"] == F.get(ordered, i + 1)["window"])
                     | ((i > 0) & (x["window"] == F.get(ordered, i - 1)["window"]))),
            lambda x: x["start"])))

    def covered(positions: Column) -> Column:
        added = F.transform(positions, lambda p, i: F.least(F.lit(3), F.get(positions, i + 1) - p))
        return F.aggregate(added, F.lit(0), lambda total, n: total + n)

    hashes = F.transform(text_words, lambda w: F.xxhash64(w))
    return let(let(hashes, windows), lambda found: F.when(
        F.size(F.array_distinct(found)) == F.size(found), F.lit(0)).otherwise(
        let(starts(found), covered))).cast("long")


def text_statistics(text: Column) -> list[Column]:
    """Counts that the rules use; a null text counts as empty."""
    text = F.coalesce(text, F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD_CHARACTER))
    line_counts = let(lines, lambda x: F.struct(
        F.size(x).cast("long").alias("n_lines"),
        (F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines")))
    word_counts = let(words(text), lambda w: F.struct(
        F.size(w).cast("long").alias("n_words"),
        F.length(F.array_join(w, "")).cast("long").alias("word_chars"),
        _repeated_words(w).alias("n_repeat_words")))
    return [
        word_counts.alias("word_counts"), line_counts.alias("line_counts"),
        count_of(text, SYMBOLS).alias("n_symbols"),
        count_of(text, "A-Z").alias("n_capitals"), count_of(text, "!").alias("n_exclamations"),
    ]


def with_statistics(docs: DataFrame, *keep: str) -> DataFrame:
    """The named columns of ``docs`` with the statistics of ``text`` beside them."""
    return (docs.select(*keep, *text_statistics(F.col("text")))
            .select(*keep, "word_counts.*", "line_counts.*", "n_symbols", "n_capitals",
                    "n_exclamations"))


@dataclass(frozen=True)
class LabelModel:
    """How far the votes can be trusted: the share of good texts, and each vote's odds.

    ``log_odds[r][v]`` is the log of how much likelier rule ``r`` casts vote
    ``v`` on a good text than on a bad one.
    """

    good_share: float
    log_odds: tuple[dict[int, float], ...]

    @classmethod
    def of_rates(cls, good_share: float, rates: list[tuple[float, float]]) -> LabelModel:
        """From each rule's share of votes against good texts, and against bad ones."""
        return cls(good_share, tuple(
            {GOOD: math.log((1 - on_good) / (1 - on_bad)), BAD: math.log(on_good / on_bad), ABSTAIN: 0.0}
            for on_good, on_bad in rates))

    def posterior(self, votes: list[Column]) -> Column:
        """The probability that a text with these votes is good."""
        prior = math.log(self.good_share / (1 - self.good_share))
        terms = [F.when(vote == GOOD, odds[GOOD]).when(vote == BAD, odds[BAD]).otherwise(odds[ABSTAIN])
                 for vote, odds in zip(votes, self.log_odds, strict=True)]
        return 1 / (1 + F.exp(-reduce(lambda a, b: a + b, terms, F.lit(prior))))


def fit_label_model(statistics: DataFrame, rules: list[Rule], max_false_alarms: float = 0.002,
                    rounds: int = 500, tolerance: float = 1e-9) -> LabelModel:
    """Estimate from their agreement how far the rules are right, without labels.

    All documents are counted by their combination of votes. There are at most
    3 to the power of the number of rules of them, however large the corpus,
    so only these counts come to the driver, where the estimates settle. Each
    rule has two rates of votes against a text, one for good and one for bad
    texts: a rule that finds one kind of junk votes for most other junk, so
    its vote for a text says little and its vote against says much. The bounds
    of the rules are set so that at most the share ``max_false_alarms`` of good
    texts gets a vote against. The estimates keep to that; it names the two
    classes and keeps the rarer kinds of junk out of the good one. An empty
    table leaves the first guess.
    """
    names = [f"vote_{r}" for r in range(len(rules))]
    counted = (statistics.select(*(rule.vote().alias(n) for rule, n in zip(rules, names, strict=True)))
               .groupBy(*names).count().collect())
    patterns = [(tuple(row[n] for n in names), row["count"]) for row in sorted(counted)]
    total = sum(n for _, n in patterns)
    model = LabelModel.of_rates(0.8, [(max_false_alarms, 0.5)] * len(rules))
    for _ in range(rounds if total else 0):
        good = 0.0
        # By rule and class (good, bad): votes cast, and votes against.
        cast = [[0.0, 0.0] for _ in rules]
        against = [[0.0, 0.0] for _ in rules]
        for votes, n in patterns:
            odds = math.log(model.good_share / (1 - model.good_share)) + sum(
                terms[vote] for terms, vote in zip(model.log_odds, votes, strict=True))
            p = 1 / (1 + math.exp(-odds))
            good += n * p
            for r, vote in enumerate(votes):
                for k, share in enumerate((p, 1 - p)):
                    cast[r][k] += n * share * (vote != ABSTAIN)
                    against[r][k] += n * share * (vote == BAD)
        rates = [(min((no[0] + 0.001) / (all_[0] + 1), max_false_alarms), (no[1] + 0.5) / (all_[1] + 1))
                 for no, all_ in zip(against, cast, strict=True)]
        before, model = model, LabelModel.of_rates((good + 0.8) / (total + 1), rates)
        if abs(before.good_share - model.good_share) < tolerance:
            break
    return model


def with_verdict(statistics: DataFrame, model: LabelModel, rules: list[Rule]) -> DataFrame:
    """Add ``base_failed``, ``quality`` (the posterior) and ``kept``.

    ``base_failed`` marks texts too short to judge and texts that mostly
    repeat themselves; those go whatever the rules say.
    """
    base_failed = ((F.col("n_words") < MIN_WORDS)
                   | (100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words")))
    return (statistics.withColumn("base_failed", base_failed)
            .withColumn("quality", model.posterior([rule.vote() for rule in rules]))
            .withColumn("kept", ~F.col("base_failed") & (F.col("quality") >= 0.5)))


def keep_good(docs: DataFrame, statistics: DataFrame | None = None) -> DataFrame:
    """The rows of ``docs`` whose text is kept, with their columns unchanged.

    The rules are weighed on ``statistics`` of the same texts, computed here
    if not given. Repeated rows share one verdict; an empty text is dropped.
    """
    rules = default_rules()
    model = fit_label_model(with_statistics(docs) if statistics is None else statistics, rules)
    judged = with_verdict(with_statistics(docs.select(F.struct(*docs.columns).alias("row"), "text"), "row"),
                          model, rules)
    return judged.filter("kept").select("row.*")
