"""Token counts by section: each document is encoded once, as a whole.

Counting the tokens of each section on its own gives wrong sums, because a tokenizer
also joins characters across a section's edge.  Here the whole text is encoded, every
token is mapped to the characters it stands for, and these spans are joined with the
spans of the sections.  A token that crosses an edge is counted once, by rule:

* ``first``: it belongs to the section in which it begins;
* ``most``: to the section that holds most of its bytes, or the earlier one of equals.

So the counts of a document's sections always add up to its token count.
"""

from __future__ import annotations

import base64
import os
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from quoteforge.llm.words import slices

# The split pattern that the byte-level vocabularies in use here were made with.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# The pattern looks ahead from white space and overflows its stack on very long runs of it.
LONG_GAP = re.compile(r"[^\S\x1c-\x1f]{10000,}")
SCHEMA = "doc_id long, section int, first_char long, last_char long, n_tokens long"


def encoded(text: str, words, gaps) -> list[int]:
    """The tokens of a text.  ``words`` encodes it by the pattern, ``gaps`` takes a very long run of white space as the one piece that it is."""
    tokens, at = [], 0
    for gap in LONG_GAP.finditer(text):
        # The last white space before a word is left to the word.
        stop = gap.end() - (gap.end() < len(text))
        tokens += words(text[at : gap.start()]) + gaps(text[gap.start() : stop])
        at = stop
    return tokens + words(text[at:])


def section_of(ends: np.ndarray, edges: np.ndarray, rule: str) -> np.ndarray:
    """Section of each token, from the tokens' ends and the sections' starts (and the last end), all in bytes."""
    starts = np.concatenate([[0], ends[:-1]])
    chosen = np.searchsorted(edges, starts, side="right") - 1
    if rule == "most":
        last = np.searchsorted(edges, ends, side="left") - 1
        for i in np.flatnonzero(last > chosen).tolist():
            inner = np.clip(edges[chosen[i] : last[i] + 2], starts[i], ends[i])
            chosen[i] += int(np.diff(inner).argmax())
    return chosen


def count_by_line(docs: DataFrame, vocabulary: str | None = None, rule: str = "first") -> DataFrame:
    """Tokens in each line of each document.

    ``vocabulary`` is a file of byte-pair ranks; by default ``byte_bpe_50k.tiktoken`` in
    the folder that the environment variable ``TOKENIZER_DIR`` names.  The driver reads it.

    Returns ``doc_id``, ``section`` (the line's number from 0), ``first_char`` and
    ``last_char`` (exclusive; a line's break belongs to it) and ``n_tokens``.  Special
    tokens in a text are ordinary text.  A null or empty text has one empty line with no
    token.  Each row given is counted by itself, repeated ones too.
    """
    if rule not in ("first", "most"):
        raise ValueError(f"unknown rule for tokens that cross an edge: {rule}")
    with open(vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"), "rb") as file:
        lines = file.read()

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import tiktoken

        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines.splitlines())}
        words, gaps = (tiktoken.Encoding("ranks", pat_str=pattern, mergeable_ranks=ranks, special_tokens={}).encode_ordinary for pattern in (PATTERN, "(?s).+"))
        sizes = np.zeros(max(ranks.values()) + 1, np.int64)
        sizes[list(ranks.values())] = [len(token) for token in ranks]
        for batch in slices(batches, size=2 << 20):
            columns: list[list[np.ndarray]] = [[] for _ in range(4)]
            lengths = []
            for text in batch.column("text").to_pylist():
                raw = np.frombuffer((text or "").encode(), np.uint8)
                ends = np.cumsum(sizes[np.array(encoded(text or "", words, gaps), np.int64)])
                breaks = np.flatnonzero(raw == 10) + 1
                edges = np.unique(np.concatenate([[0], breaks, [len(raw)]]))
                count = max(len(edges) - 1, 1)
                chars = np.concatenate([[0], np.cumsum((raw & 0xC0) != 0x80)])[edges]
                tokens = np.bincount(section_of(ends, edges, rule), minlength=count) if len(ends) else np.zeros(count, np.int64)
                lengths.append(count)
                for column, values in zip(columns, (np.arange(count), chars[:-1] if len(raw) else chars, chars[1:] if len(raw) else chars, tokens)):
                    column.append(values)
            section, first, last, tokens = (np.concatenate(x) for x in columns)
            yield pa.record_batch({
                "doc_id": batch.column("doc_id").take(pa.array(np.repeat(np.arange(len(batch)), lengths))),
                "section": pa.array(section, pa.int32()),
                "first_char": pa.array(first, pa.int64()),
                "last_char": pa.array(last, pa.int64()),
                "n_tokens": pa.array(tokens, pa.int64()),
            })

    return docs.select("doc_id", "text").mapInArrow(counted, SCHEMA)
