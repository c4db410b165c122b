"""Scores of the suffix tree against a plain tree, on texts made up for the test."""

from __future__ import annotations

import math
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest

from quoteforge.llm import suffix_tree_lm

DOCS = "doc_id long, text string, key long, n string"
END = "\n"


def tokens_of(text):
    folded = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return (*re.findall("[^\\x20\\x09-\\x0D]+", folded), END)


class PlainTree:
    def __init__(self, texts, least, divergence=0.5, strength=1.0):
        self.follow, self.strength = defaultdict(Counter), strength
        for tokens in map(tokens_of, texts):
            for at in range(len(tokens)):
                for back in range(min(at, 3) + 1):
                    self.follow[tokens[at - back : at]][tokens[at]] += 1
        self.words = self.follow.get((), Counter())
        self.total = self.words.total()
        self.kept = {}
        for context in sorted(self.follow, key=len):
            seen = {w: n for w, n in self.follow[context].items() if n >= least}
            if context and seen:
                before = {w: self.chance(context[1:], w) for w in seen}
                total, left = self.follow[context].total(), 1 - sum(seen.values()) / (self.follow[context].total() + strength)
                gain = sum(n * math.log((n / (total + strength) + left * before[w]) / before[w]) for w, n in seen.items())
                if gain + (total - sum(seen.values())) * math.log(left) > divergence * len(seen) * math.log(total):
                    self.kept[context] = ({w: n / (total + strength) for w, n in seen.items()}, left)

    def base(self, word):
        return (self.words[word] + 0.5) / max(self.total + 0.5 * (len(self.words) + 1), 0.5)

    def chance(self, context, word):
        if not context:
            return self.base(word)
        own, left = self.kept.get(context, ({}, 1.0))
        return own.get(word, 0.0) + left * self.chance(context[1:], word)

    def score(self, text):
        tokens = tokens_of(text)
        return sum(math.log10(self.chance(tokens[max(0, at - 3) : at], token)) for at, token in enumerate(tokens))


@pytest.fixture(scope="module")
def rows():
    draw = random.Random(8)
    words = ["boat", "Straße", "the", "THE", "of", "a", "in", *(f"w{i}" for i in range(40))]
    prose = lambda n: " ".join(draw.choice(words) for _ in range(n))
    phrases = [prose(draw.randint(3, 6)) for _ in range(12)]
    texts = ["\n".join(draw.choice([*phrases, prose(3)]) for _ in range(draw.randint(1, 30))) for _ in range(120)]
    texts += [texts[0]] * 5 + [None, "", " \t", "one", "in the boat " * 2000, "new words only"]
    return [(i, text, 1, "x") for i, text in enumerate(texts)]


@pytest.mark.parametrize(("least", "frequent", "bits"), [(4, 1 / 200_000, 25), (2, 0.01, 11), (3, 2.0, 12)])
def test_scores_match_a_plain_tree(spark, rows, least, frequent, bits):
    docs = spark.createDataFrame(rows, DOCS).repartition(5)
    plain = PlainTree([text for i, text, *_ in rows if i % 3], least)
    assert {len(context) for context in plain.kept} == {1, 2, 3}
    found = suffix_tree_lm.score_documents(docs, docs.filter("doc_id % 3 > 0"), least=least, divergence=0.5, frequent=frequent, bits=bits).collect()
    assert len(found) == len(rows)
    for r in found:
        tokens = tokens_of(rows[r.doc_id][1])
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(tokens), sum(t in plain.words for t in tokens), plain.total)
        assert math.isclose(r.base_score, sum(math.log10(plain.base(t)) for t in tokens), rel_tol=1e-9)
        assert math.isclose(r.score, plain.score(rows[r.doc_id][1]), rel_tol=1e-9)


def test_order_counts_and_chances_add_up(rows):
    plain = PlainTree([text for _, text, *_ in rows], 2)
    for context in [(), *list(plain.kept)[::50]]:
        assert math.isclose(sum(plain.chance(context, w) for w in plain.words) + 0.5 / (plain.total + 0.5 * (len(plain.words) + 1)) * math.prod(plain.kept[context[i:]][1] for i in range(len(context)) if context[i:] in plain.kept), 1)
    assert plain.score("in the boat in the boat") > plain.score("boat boat in in the the") + 3


def test_without_texts_or_training(spark, rows):
    docs = spark.createDataFrame(rows, DOCS)
    assert {r.score for r in suffix_tree_lm.score_documents(docs, docs.filter("false"), bits=11).collect()} == {0.0}
    assert suffix_tree_lm.score_documents(docs.filter("false"), docs, bits=11).collect() == []


def test_packed_sequences_are_short_and_come_back_whole():
    draw = np.random.default_rng(3)
    vocabulary = draw.integers(1, 2**63, 3000, np.uint64)
    keys = vocabulary[np.minimum(draw.zipf(1.3, 40_000), 3000) - 1]
    listed = vocabulary[:2900].view(np.int64)
    words = suffix_tree_lm.FrequentWords(pa.table({"key": listed, "n": np.arange(2900, 0, -1), "value": np.zeros(2900)}))
    first, length = np.arange(len(keys) - 3), draw.integers(2, 5, len(keys) - 3).astype(np.uint8)
    size = 0
    for _, chosen, parts in words.pack(keys, words.number(keys), first, length, 4):
        size += len(suffix_tree_lm._pressed(parts))
        tokens = words.unpack(*parts)
        for at, column in zip(chosen.tolist(), tokens.T.tolist()):
            size_of = int(length[at])
            assert column[:size_of] == keys[at : at + size_of].tolist() and not any(column[size_of:])
    assert size < 8 * len(first)  # less than one key for each sequence
