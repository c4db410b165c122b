"""Quality filtering by weak supervision: rules vote, and their accuracies are learned.

Each rule looks at one property of a text and votes good (1), bad (-1) or abstains
(0).  No rule is trusted by itself.  Expectation-maximisation estimates, without
any label, how often each rule votes each way on good and on bad texts.  Rules that
agree support each other.  From these rates and its votes each document gets a
probability of being good.

Everything is a DataFrame expression.  The corpus is read once to count vote
patterns; there are at most 3 to the power of the number of rules, so the
estimation runs on a table of bounded size, however large the corpus is.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quoteforge.functions.columns import settle
from quoteforge.llm.tables import stored

SPACES = " \t\n\x0b\f\r"
FEATURES = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
EXTRA = ["n_lines", "n_bars", "n_shouted", "n_marks"]


def measure(docs: DataFrame, repeat: int = 5) -> DataFrame:
    """Add the measured properties of each text (``FEATURES`` and ``EXTRA``) to the documents.

    * ``n_words``, ``word_chars``: words and the characters in them.
    * ``n_symbols``: characters of ``#*$%&|<>``; ``n_bars``: the ``|`` among them.
    * ``n_lines``, ``n_dup_lines``: lines with a word, and those equal to an earlier one.
    * ``n_repeat_words``: words inside ``repeat``-word windows that occur twice or more in the text.
    * ``n_shouted``: runs of three or more capitals; ``n_marks``: runs of two or more
      characters that are neither letters, digits nor separators.

    A null text has no words.  Columns of ``docs`` with these names are replaced.
    """
    made = [*FEATURES, *EXTRA]
    own = [c for c in docs.columns if c not in made]
    text = F.coalesce(F.col("text"), F.lit(""))
    bare = F.btrim(text, F.lit(SPACES))
    words = F.when(bare == "", F.array().cast("array<string>")).otherwise(F.split(bare, "[ \\t-\\r]+"))
    lines = F.filter(F.split(text, "\n"), lambda x: F.btrim(x, F.lit(SPACES)) != "")
    split = docs.select(*own, words.alias("_words"), lines.alias("_lines"))
    hashed = split.withColumn("_keys", F.transform("_words", lambda x: F.xxhash64(x)))
    window = F.transform(
        F.slice("_keys", F.lit(1), F.greatest(F.size("_keys") - (repeat - 1), F.lit(0))),
        lambda x, i: F.xxhash64(x, *[F.get(F.col("_keys"), i + k) for k in range(1, repeat)]),
    )
    windows = hashed.withColumn("_windows", window)
    # Only texts with a repeated window need their windows sorted, which finds the repeats.
    repeats = F.size(F.array_distinct("_windows")) < F.size("_windows")
    ordered = F.when(repeats, F.sort_array(F.transform("_windows", lambda x, i: F.struct(x.alias("key"), i.alias("at")))))
    same = lambda x, other: F.coalesce(x["key"] == F.get(F.col("_ordered"), other)["key"], F.lit(False))
    twice = F.filter("_ordered", lambda x, i: same(x, i + 1) | F.when(i > 0, same(x, i - 1)).otherwise(False))
    found = windows.withColumn("_ordered", ordered).withColumn("_at", F.sort_array(F.transform(twice, lambda x: x["at"])))
    covered = F.aggregate(
        F.transform("_at", lambda x, i: F.least(F.lit(repeat), F.coalesce(F.get(F.col("_at"), i + 1) - x, F.lit(repeat)))),
        F.lit(0).cast("long"),
        lambda total, x: total + x,
    )
    return settle(
        found.select(
            *own,
            F.size("_words").cast("long").alias("n_words"),
            F.length(F.array_join("_words", "")).cast("long").alias("word_chars"),
            F.regexp_count(text, F.lit("[#*$%&|<>]")).cast("long").alias("n_symbols"),
            (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long").alias("n_dup_lines"),
            F.coalesce(covered, F.lit(0)).cast("long").alias("n_repeat_words"),
            F.size("_lines").cast("long").alias("n_lines"),
            (F.length(text) - F.length(F.replace(text, F.lit("|"), F.lit("")))).cast("long").alias("n_bars"),
            F.regexp_count(text, F.lit("\\p{Lu}{3,}")).cast("long").alias("n_shouted"),
            F.regexp_count(text, F.lit("[^\\p{L}\\p{N}\\s]{2,}")).cast("long").alias("n_marks"),
        ),
        made,
    )


def base_failed(min_words: int = 10, max_repeat_percent: int = 20) -> Column:
    """True for texts too short or too repetitive for the rules to judge."""
    return (F.col("n_words") < min_words) | (100 * F.col("n_repeat_words") > max_repeat_percent * F.col("n_words"))


def _vote(share: Column, good_upto: float, bad_from: float) -> Column:
    return F.when(share <= good_upto, 1).when(share >= bad_from, -1).otherwise(0)


def rules() -> dict[str, Column]:
    """The rules by name.  Each is an expression over measured texts with the value 1, 0 or -1."""
    words = F.greatest(F.col("n_words"), F.lit(1))
    length = F.col("word_chars") / words
    return {
        "symbols": _vote((F.col("n_symbols") - F.col("n_bars")) / words, 0.02, 0.2),
        "shouting": _vote(F.col("n_shouted") / words, 0.05, 0.4),
        "marks": _vote(F.col("n_marks") / words, 0.05, 0.4),
        # One rule for both kinds of repetition: two would count the same fault twice.
        "repetition": F.when(F.col("n_dup_lines") >= 0.6 * F.greatest(F.col("n_lines"), F.lit(1)), -1).when(F.col("n_repeat_words") <= 0.02 * words, 1).otherwise(0),
        "word_length": F.when(length.between(3, 12), 1).when((length < 2) | (length > 25), -1).otherwise(0),
    }


# Before anything is learned: how often a rule votes each way, on good and on bad texts.
START = {1: (0.90, 0.50), 0: (0.099, 0.10), -1: (0.001, 0.40)}


@dataclass
class RuleModel:
    """``good``: the share of good texts; ``rates``: how often each rule votes each way on good and on bad texts."""

    good: float
    rates: dict[str, dict[int, tuple[float, float]]]

    def chance(self, votes: dict[str, int]) -> float:
        """Probability that a text with these votes is good."""
        odds = self.good / (1 - self.good)
        for rule, vote in votes.items():
            good, bad = self.rates[rule][vote]
            odds *= good / bad
        return odds / (1 + odds)

    def probability(self, votes: dict[str, Column]) -> Column:
        """The same as an expression over columns of votes."""
        odds = F.lit(math.log(self.good / (1 - self.good)))
        for rule, vote in votes.items():
            weight = {v: math.log(good / bad) for v, (good, bad) in self.rates[rule].items()}
            odds = odds + F.when(vote == 1, weight[1]).when(vote == -1, weight[-1]).otherwise(weight[0])
        return 1 / (1 + F.exp(-odds))


def fit(measured: DataFrame, steps: int = 200, belief: float = 0.1, good_share: float = 0.9) -> RuleModel:
    """Estimate the rules' vote rates from measured texts that pass the base test.

    ``belief`` is the weight of the starting rates and of ``good_share``, as a share of
    all texts (one text at least).  It keeps every rate above zero and the two classes
    from changing places.  Without any text the starting rates are returned.
    """
    votes = rules()
    patterns = measured.filter(~base_failed()).groupBy(*[v.alias(r) for r, v in votes.items()]).agg(F.count("*").alias("n")).collect()
    total = sum(p["n"] for p in patterns)
    weight = max(1.0, belief * total)
    model = RuleModel(good_share, {rule: START for rule in votes})

    def rate(rule: str, vote: int, side: list[float], start: float, prior: float) -> float:
        return (sum(s for p, s in zip(patterns, side) if p[rule] == vote) + weight * prior * start) / (sum(side) + weight * prior)

    for _ in range(steps if total else 0):
        good = [p["n"] * model.chance({rule: p[rule] for rule in votes}) for p in patterns]
        bad = [p["n"] - g for p, g in zip(patterns, good)]
        after = RuleModel(
            (sum(good) + weight * good_share) / (total + weight),
            {r: {v: (rate(r, v, good, g, good_share), rate(r, v, bad, b, 1 - good_share)) for v, (g, b) in START.items()} for r in votes},
        )
        moved, model = abs(after.good - model.good), after
        if moved < 1e-9:
            break
    return model


def judge(measured: DataFrame, model: RuleModel, threshold: float = 0.5) -> DataFrame:
    """Add ``base_failed``, ``quality`` (probability of being good) and ``kept`` to measured texts."""
    return settle(
        measured.withColumns({"base_failed": base_failed(), "quality": model.probability(rules())}).withColumn(
            "kept", ~F.col("base_failed") & (F.col("quality") >= threshold)
        ),
        ["base_failed", "quality", "kept"],
    )


def quality_report(docs: DataFrame) -> DataFrame:
    """``doc_id``, the measured properties, the quality and the verdict of each document; one row for each row given."""
    measured = stored(measure(docs.select("doc_id", "text")).drop("text"))
    return judge(measured, fit(measured)).select("doc_id", *FEATURES, "base_failed", "kept", "quality")


def keep_good(docs: DataFrame) -> DataFrame:
    """The documents that the rules, weighed by their learned accuracies, let pass."""
    short = docs.select(F.struct("*").alias("row"), "text")
    model = fit(measure(short.select("text")).drop("text"))
    return judge(measure(short), model).filter("kept").select("row.*")
