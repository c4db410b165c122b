"""The corpus pipeline on documents made up for the test."""

from __future__ import annotations

import random

import corpus_pipeline


def test_pipeline_cleans_and_packs(spark, scratch):
    draw = random.Random(4)
    prose = lambda n: " ".join("".join(draw.choice("abcdefgh") for _ in range(6)) for _ in range(n))
    item, shared = prose(12), prose(40)
    texts = [prose(300) for _ in range(30)]
    texts += [texts[0], f"{prose(50)} {item} {prose(50)}", f"{prose(100)} {shared}", f"{shared} {prose(100)}", "too short", None]
    spark.createDataFrame([(i, t, "en", "one", len(t or "")) for i, t in enumerate(texts)], "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([(0, item)], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    parts = [p for b in corpus_pipeline.run(spark, scratch).collect() for p in b.parts]
    words = {}
    for part in sorted(parts, key=lambda p: (p.doc_id, p.first_word)):
        words.setdefault(part.doc_id, []).extend(part.text.split())
    assert set(words) == set(range(34)) - {30}
    assert all(words[i] == texts[i].split() for i in range(30))
    assert [len(words[i]) for i in (31, 32, 33)] == [100, 140, 100]
