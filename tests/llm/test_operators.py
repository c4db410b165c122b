"""Each operator on small rows made up for the tests, odd ones included, against plain Python."""

from __future__ import annotations

import hashlib
import json
import random
import re
from collections import Counter, defaultdict

import pytest
import xxhash

from quoteforge.llm import decontaminate, language_id, licenses, packing, quality_rules, simhash, substring_dedup, token_counts, tool_calls

DOCS = "doc_id long, text string, lang string, source string, rest string"
WORD = re.compile(r"[^\x20\x09-\x0D]+")


def lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


@pytest.fixture(scope="module")
def rows():
    draw = random.Random(5)
    vocabulary = ["".join(draw.choice("abcdeéß") for _ in range(draw.randint(1, 12))) for _ in range(80)]
    prose = lambda n: " ".join(draw.choice(vocabulary) for _ in range(n))
    shared = prose(60)
    texts = [prose(draw.randint(1, 200)) for _ in range(40)]
    texts += [f"{prose(30)}\n{shared}\t{prose(5)}" for _ in range(5)]
    texts += [texts[0], texts[0], texts[1] + " tail", prose(9000), "word " * 3000, "x" * 50_000]
    texts += [None, "", " \n\t ", "one", "Two  words", "!!! ***"]
    return [(i, t, "en", "hot" if i % 3 else None, "kept") for i, t in enumerate(texts)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, DOCS).repartition(5)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], DOCS)


def test_substring_dedup_matches_brute_force(docs, rows, empty):
    found = {r.doc_id: r for r in substring_dedup.repeat_report(docs).collect()}
    cut = {r.doc_id: r for r in substring_dedup.cut_repeats(docs).collect()}
    seen = set()
    for i, text, *_ in rows:
        words = WORD.findall(text or "")
        covered = set()
        for at in range(len(words) - 19):
            window = tuple(words[at : at + 20])
            covered |= set(range(at, at + 20)) if window in seen else set()
            seen.add(window)
        left = [w for at, w in enumerate(words) if at not in covered]
        digest = hashlib.sha256(" ".join(left).encode()).hexdigest()
        assert tuple(found[i]) == (i, len(words), len(covered), digest)
        assert WORD.findall(cut[i].text or "") == left and (cut[i].text is None) == (text is None) and cut[i].rest == "kept"
    assert substring_dedup.cut_repeats(empty).columns == empty.columns and substring_dedup.repeat_report(empty).count() == 0


@pytest.mark.parametrize("gap", ["  ", "\r\n", "\n\n", "\n    "])
def test_copies_spaced_differently_are_cut(spark, gap):
    draw = random.Random(4)
    passages = [[draw.choice("in the boat we sat by a river and ate our last bread".split()) + draw.choice(["", "", "s"]) for _ in range(21)] for _ in range(200)]
    texts = [" ".join(p) for p in passages] + [gap.join(p) for p in passages]
    copies = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert {r.doc_id: r.n_removed for r in substring_dedup.repeat_report(copies).collect()} == {i: 21 * (i >= 200) for i in range(400)}


def test_rows_given_twice_do_not_cut_each_other(spark):
    text = " ".join(map(str, range(50)))
    twice = spark.createDataFrame([(1, text), (1, text), (None, text), (2, text)], "doc_id long, text string")
    assert sorted((r.doc_id or 0, r.n_removed) for r in substring_dedup.repeat_report(twice).collect()) == [(0, 0), (1, 0), (1, 0), (2, 50)]


def test_texts_that_share_an_id_are_cut_on_their_own(spark):
    text, other = (" ".join(f"{name}{i}" for i in range(50)) for name in "ab")
    given = spark.createDataFrame([(1, text, "x"), (2, text, "y"), (2, other, "z")], "doc_id long, text string, text_key string")
    assert {(r.doc_id, r.text_key): r.text for r in substring_dedup.cut_repeats(given).collect()} == {(1, "x"): text, (2, "y"): "", (2, "z"): other}


def test_simhash_matches_brute_force(docs, rows, empty):
    found = {r.doc_id: r for r in simhash.near_duplicates(docs).collect()}
    prints = {}
    for i, text, *_ in rows:
        words = WORD.findall(lower(text))
        hashes = [xxhash.xxh64_intdigest(" ".join(words[a : a + 3]), 42) for a in range(max(1, len(words) - 2))] if words else []
        prints[i] = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
        assert found[i].fingerprint == f"{prints[i]:016x}"
    group = {i: i for i in prints}
    for _ in prints:
        group = {i: min(group[j] for j in prints if (prints[i] ^ prints[j]).bit_count() <= 3) for i in prints}
    assert {i: r.component_id for i, r in found.items()} == group
    assert {r.doc_id for r in simhash.drop_near_duplicates(docs).collect()} == set(group.values())
    assert simhash.near_duplicates(empty).count() == 0


def test_near_copies_are_dropped_by_row(spark):
    first, second, third, fourth = (" ".join(f"{name}{i}" for i in range(60)) for name in "abcd")
    given = [(1, first), (2, first), (2, second), (3, third), (3, third), (4, third), (None, third), (None, fourth), (None, fourth)]
    left = simhash.drop_near_duplicates(spark.createDataFrame(given, "doc_id long, text string")).collect()
    assert sorted(map(tuple, left), key=lambda r: r[1]) == [(1, first), (2, second), (3, third), (None, fourth)]


def test_tree_search_misses_nothing():
    draw = random.Random(3)
    values = [draw.getrandbits(64) for _ in range(20)]
    values = list({v ^ (1 << draw.randrange(64)) ^ (1 << draw.randrange(64)) for v in values for _ in range(15)})
    tree = simhash.Tree()
    for i, value in enumerate(values):
        assert sorted(tree.add(value, i, 3)) == [j for j in range(i) if (values[j] ^ value).bit_count() <= 3]


def test_quality_rules_measure_and_judge(spark, docs, rows, empty):
    for r in quality_rules.quality_report(docs).collect():
        text = rows[r.doc_id][1] or ""
        words = WORD.findall(text)
        windows = Counter(tuple(words[a : a + 5]) for a in range(len(words) - 4))
        repeated = {a + k for a in range(len(words) - 4) if windows[tuple(words[a : a + 5])] > 1 for k in range(5)}
        lines = [x for x in text.split("\n") if WORD.search(x)]
        assert tuple(r)[1:6] == (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated))
        assert r.base_failed == (len(words) < 10 or 100 * len(repeated) > 20 * len(words))
    draw = random.Random(1)
    prose = lambda mark: " ".join("".join(draw.choice("abcde") for _ in range(5)) + mark for _ in range(60))
    mixed = spark.createDataFrame([(i, prose("" if i % 10 else "***")) for i in range(300)], "doc_id long, text string")
    assert {r.doc_id for r in quality_rules.keep_good(mixed).collect()} == {i for i in range(300) if i % 10}
    assert quality_rules.quality_report(empty).count() == 0


@pytest.mark.parametrize("block_words", [100_000, 15])
def test_leaks_match_brute_force(spark, docs, rows, block_words):
    words_of = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower(t))
    long = words_of(rows[3][1] + " " + rows[4][1])
    items = [(7, " ".join(long[:25])), (10, "..".join(long[5:30])), (2, "two WORDS"), (3, None), (None, " ".join(rows[42][1].split()[:12])), (4, " - ")]
    windows = defaultdict(set)
    for name, text in items:
        words = words_of(text)
        for at in range(max(1, len(words) - 9) if words else 0):
            windows[tuple(words[at : at + 10])].add(name)
    named_alike = docs.selectExpr("*", "1 items", "'kept' spans")
    found = decontaminate.find_leaks(named_alike, spark.createDataFrame(items, "item_id long, text string"), block_words=block_words)
    for r in found.collect():
        words, hit, names = words_of(rows[r.doc_id][1]), set(), set()
        for window, owners in windows.items():
            for at in range(len(words) - len(window) + 1):
                if tuple(words[at : at + len(window)]) == window:
                    hit |= set(range(at, at + len(window)))
                    names |= owners
        assert {i for s in r.spans for i in range(s.start, s.stop)} == hit
        assert r["items"] == sorted(str(n) for n in names if n is not None) and r.n_words == len(words)


def test_packed_parts_give_back_the_texts(docs, rows, empty):
    parts = defaultdict(list)
    bins = packing.pack(docs, capacity=100, per_source=2).collect()
    for one in bins:
        assert sum(p.n_words for p in one.parts) == one.n_words <= 100
        assert max(Counter(rows[p.doc_id][3] for p in one.parts).values()) <= 2
        assert not {rows[0][0], 45} <= {p.doc_id for p in one.parts}  # document 45 is a copy of the first
        for p in one.parts:
            parts[p.doc_id].append((p.first_word, p.text))
    for i, text, *_ in rows:
        begin = WORD.search(text or "")
        assert "".join(t for _, t in sorted(parts[i])) == (text[begin.start() :] if begin else "")
    assert len({b.bin_id for b in bins}) == len(bins) and packing.pack(empty).count() == 0


def test_best_fit_takes_the_tightest_bin_without_conflict():
    bins = packing.best_fit([70, 60, 30, 30], ["a", "b", "b", "a"], [1, 2, 3, 3], 100, 1)
    assert bins == [[0, 2], [1, 3]]


def test_languages_are_told_apart(spark, empty):
    words = {"en": "the of and with from", "de": "der und mit von nicht", "fr": "les des avec pour dans", "es": "los las con para como"}
    draw = random.Random(2)
    rows = [(i, " ".join(draw.choice(words[lang].split()) for _ in range(30)), lang) for i, lang in enumerate(list(words) * 40)]
    docs = spark.createDataFrame([*rows, (900, None, "en"), (901, "12 !", "de")], "doc_id long, text string, lang string")
    found = {r.doc_id: r for r in language_id.predict(docs, language_id.train(docs.filter("doc_id < 100"))).collect()}
    assert all(found[i].lang_pred == lang and 0 <= found[i].score <= 1 for i, _, lang in rows)
    assert found[900].lang_pred == found[901].lang_pred == "und"
    assert language_id.predict(docs, language_id.train(docs.filter("false"))).select("lang_pred").distinct().count() == 1


@pytest.mark.parametrize("rule", ["first", "most"])
def test_line_tokens_add_up(docs, rows, rule):
    lines = defaultdict(list)
    for r in token_counts.count_by_line(docs, rule=rule).collect():
        lines[r.doc_id].append(r)
    for i, text, *_ in rows:
        assert "".join((text or "")[r.first_char : r.last_char] for r in sorted(lines[i], key=lambda r: r.section)) == (text or "")
    one = {r.doc_id: r.n for r in token_counts.count_by_line(docs.selectExpr("doc_id", "replace(text, '\n', 'n') text"), rule=rule).groupBy("doc_id").agg({"n_tokens": "sum"}).toDF("doc_id", "n").collect()}
    assert all(one[i] == sum(r.n_tokens for r in lines[i]) for i, text, *_ in rows if "\n" not in (text or ""))


def test_very_long_gaps_are_counted(spark):
    """Runs that the pattern can still take whole give the same tokens both ways."""
    import os

    import tiktoken
    from tiktoken.load import load_tiktoken_bpe

    ranks = load_tiktoken_bpe(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    words, gaps = (tiktoken.Encoding("x", pat_str=p, mergeable_ranks=ranks, special_tokens={}).encode_ordinary for p in (token_counts.PATTERN, "(?s).+"))
    for text in ("one" + " " * 20_000 + "two", " \n" * 10_000, "\t" * 15_000 + "!" + "\xa0" * 15_000 + "x", "a" + " " * 12_000 + "\x1cb"):
        assert token_counts.encoded(text, words, gaps) == words(text)
    docs = spark.createDataFrame([(1, "one" + " " * 2_000_000 + "two"), (2, "\n" * 1_200_000)], "doc_id long, text string")
    lines = {r.doc_id: (r.lines, r.tokens) for r in token_counts.count_by_line(docs).groupBy("doc_id").agg({"section": "count", "n_tokens": "sum"}).toDF("doc_id", "lines", "tokens").collect()}
    assert lines[1][0] == 1 and lines[2][0] == 1_200_000 and lines[1][1] > 2 and lines[2][1] > 0


def test_tokens_on_an_edge_follow_the_rule():
    import numpy as np

    ends, edges = np.array([3, 9, 12]), np.array([0, 4, 12])
    assert token_counts.section_of(ends, edges, "first").tolist() == [0, 0, 1]
    assert token_counts.section_of(ends, edges, "most").tolist() == [0, 1, 1]


def test_license_notices(spark, empty):
    docs = spark.createDataFrame([(1, "Prose here.\nreleased under the MIT license\nmore"), (2, "Licensed under the Apache License, Version 2.0!"), (3, "under the license of the poet"), (4, None)], "doc_id long, text string")
    assert sorted((r.doc_id, r.line, r.license) for r in licenses.find_licenses(docs).collect()) == [(1, 1, "MIT"), (2, 0, "Apache-2.0")]
    assert licenses.find_licenses(empty).count() == 0


def test_licenses_across_and_inside_lines(spark):
    whole = {name: texts[-1] for name, texts in licenses.known_licenses().items() if name in ("MIT", "BSD-2-Clause", "BSD-3-Clause", "GPL-3.0-only", "Apache-2.0")}
    prose = "The boat left the harbour and nobody saw it again. " * 20
    texts = [(f"{prose}\n{text.strip()}\n{prose}", [(1, name)]) for name, text in whole.items()]
    texts += [
        (" ".join(whole["MIT"].split()), [(0, "MIT")]),
        ("Copyright 2020 Foo. Released under the MIT License.", [(0, "MIT")]),
        ("Prose.\nLicensed under the Apache\nLicense, Version 2.0.", [(1, "Apache-2.0")]),
        ("Released under the MIT License.\n" * 3, [(0, "MIT"), (1, "MIT"), (2, "MIT")]),
        (prose, []),
    ]
    docs = spark.createDataFrame([(i, text) for i, (text, _) in enumerate(texts)], "doc_id long, text string")
    found = [[] for _ in texts]
    for r in licenses.find_licenses(docs).collect():
        found[r.doc_id].append((r.line, r.license))
    assert [sorted(x) for x in found] == [expected for _, expected in texts]


def test_tool_calls_are_linked_and_ordered(spark):
    """Calls made up for the test: a chain given backwards, a circle, and one fault of each kind."""
    calls = [(1, f"c{i:02}", f"c{i - 1:02}" if i else None, "add", json.dumps({"b": i, "a": 1})) for i in reversed(range(20))]
    calls += [(2, "x", "y", "add", '{"a":1,"b":2}'), (2, "y", "x", "add", '{"a":1,"b":2}'), (3, "p", None, "none", "{}"), (3, "q", None, "add", '{"a":'), (3, "r", None, "add", '{"a":"1","b":2}'), (3, "s", None, "add", '{"a":1}'), (3, "t", None, "add", '{"a":1,"b":2}')]
    results = [(1, f"c{i:02}", str(i)) for i in range(20)] + [(3, "lost", "text"), (3, "r", "r"), (3, None, "nothing")]
    schemas = spark.sql("select 'add' name, array(named_struct('name', 'a', 'type', 'integer', 'required', true), named_struct('name', 'b', 'type', 'number', 'required', true)) parameters")
    linked = tool_calls.link_calls(
        spark.createDataFrame(calls, "conv_id long, call_id string, parent_id string, name string, arguments string"),
        spark.createDataFrame(results, "conv_id long, call_id string, content string"),
        schemas,
    )
    found = {(r.conv_id, r.call_id): r for r in linked.collect()}
    assert all((found[1, f"c{i:02}"].depth, found[1, f"c{i:02}"].status) == (i, "ok") for i in range(20))
    assert found[1, "c03"].json == '{"arguments":{"a":1,"b":3},"id":"c03","name":"add","result":"3"}'
    assert {k[1]: r.status for k, r in found.items() if k[0] > 1} == {
        "x": "circular", "y": "circular", "p": "unknown tool", "q": "bad json", "r": "bad arguments", "s": "bad arguments", "t": "no result", "lost": "no call",
    }
