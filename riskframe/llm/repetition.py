"""Repetition inside a document, from a suffix array over its words.

Neighbours in the sorted order of suffixes share the longest prefixes, and
those common prefixes are the maximal repeated word sequences. The union of
their spans says how much of a text repeats, the longest one how much repeats
at a stretch. Documents are sorted together in chunks, so the work runs in
array operations.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Characters of text sorted at once.
CHUNK_CHARS = 2_000_000
SYMBOLS = "#*$%&|<>"


def common_prefixes(words: np.ndarray, doc: np.ndarray) -> np.ndarray:
    """Per position, the longest word sequence starting there that starts elsewhere in the same document too.

    ``words`` are integer codes and ``doc`` non-decreasing document numbers.
    Ranks of prefixes of 1, 2, 4, ... words are built by doubling until all
    suffixes differ; the shared length of neighbours is read off these ranks.
    """
    n = len(words)
    if not n:
        return np.zeros(0, np.int64)
    ends = np.searchsorted(doc, doc, side="right")
    rank = _ranks(doc * (int(words.max()) + 1) + words)
    levels, width, here = [rank], 1, np.arange(n)
    while rank.max() + 1 < n:
        after = here + width
        inside = after < ends
        second = np.where(inside, rank[np.minimum(after, n - 1)] + 1, 0)
        rank = _ranks(rank * (n + 1) + second)
        levels.append(rank)
        width *= 2
    order = np.argsort(rank, kind="stable")
    a, b = order[:-1], order[1:]
    shared = np.zeros(n - 1, np.int64)
    for level in reversed(range(len(levels))):
        x, y, step = a + shared, b + shared, 1 << level
        fits = (x + step <= ends[a]) & (y + step <= ends[b])
        same = fits & (levels[level][np.minimum(x, n - 1)] == levels[level][np.minimum(y, n - 1)])
        shared += same * step
    longest = np.zeros(n, np.int64)
    longest[a] = shared
    longest[b] = np.maximum(longest[b], shared)
    return longest


def _ranks(keys: np.ndarray) -> np.ndarray:
    order = np.argsort(keys, kind="stable")
    ordered = keys[order]
    rank = np.empty(len(keys), np.int64)
    rank[order] = np.concatenate([[0], np.cumsum(ordered[1:] != ordered[:-1])])
    return rank


def covered(lengths: np.ndarray) -> np.ndarray:
    """True for the positions inside the union of spans [i, i + lengths[i])."""
    here = np.arange(len(lengths))
    return np.maximum.accumulate(here + lengths) > here if len(lengths) else np.zeros(0, bool)


def _measured(texts: list[str], min_repeat: int) -> dict[str, np.ndarray]:
    """The counts of `repetition_scores` for a chunk of texts."""
    split = [text.encode().split() for text in texts]
    sizes = np.array([len(words) for words in split], np.int64)
    doc = np.repeat(np.arange(len(texts)), sizes)
    codes = pd.factorize(np.array([word for words in split for word in words], object))[0].astype(np.int64)
    longest = common_prefixes(codes, doc)
    count = lambda mask: np.bincount(doc[mask], minlength=len(texts))
    top = np.zeros(len(texts), np.int64)
    np.maximum.at(top, doc, longest)
    lines = [[line for line in text.split("\n") if line.encode().strip()] for text in texts]
    return {
        "n_words": sizes,
        "word_chars": np.array([sum(map(len, text.translate(_SPACES).split(" "))) for text in texts], np.int64),
        "n_symbols": np.array([sum(map(text.count, SYMBOLS)) for text in texts], np.int64),
        "n_dup_lines": np.array([len(x) - len(set(x)) for x in lines], np.int64),
        "n_repeat_words": count(covered(np.where(longest >= 3, 3, 0))),
        "covered_words": count(covered(np.where(longest >= min_repeat, longest, 0))),
        "longest_repeat": top,
    }


_SPACES = dict.fromkeys(range(9, 14), " ")


def repetition_scores(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", min_repeat: int = 10) -> DataFrame:
    """Return one row of counts per document.

    n_words, word_chars (characters in words), n_symbols (of ``#*$%&|<>``),
    n_dup_lines (lines with a word that equal an earlier line), n_repeat_words
    (words in three-word windows found more than once), covered_words (words
    inside repeats of at least ``min_repeat`` words, overlaps counted once) and
    longest_repeat (words of the longest repeat). Words are separated by ASCII
    white space. Null and blank texts count 0 everywhere; every row of ``docs``
    gives one row.
    """
    source = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    names = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "covered_words", "longest_repeat"]

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            start, texts, chars = 0, [], 0
            for end, text in enumerate(batch.column(1), 1):
                texts.append(text.as_py() or "")
                chars += len(texts[-1])
                if chars >= CHUNK_CHARS or end == len(batch):
                    found = _measured(texts, min_repeat)
                    yield pa.RecordBatch.from_arrays(
                        [batch.column(0).slice(start, end - start), *(pa.array(found[n]) for n in names)], ["id", *names])
                    start, texts, chars = end, [], 0

    kind = source.schema["id"].dataType.simpleString()
    return source.mapInArrow(measure, f"id {kind}, " + ", ".join(f"{n} long" for n in names))


def repetition_rules(scores: DataFrame, min_words: int = 50, max_repeat_words: float = 0.5, max_covered: float = 0.3,
                     max_longest: float = 0.2) -> DataFrame:
    """Add base_failed and kept to `repetition_scores`.

    A document fails the base rule with fewer than ``min_words`` words or more
    than ``max_repeat_words`` of them in repeated windows. It is kept if it
    passes and its longer repeats cover at most ``max_covered`` of its words,
    the longest one at most ``max_longest``.
    """
    words = F.col("n_words")
    failed = (words < min_words) | (F.col("n_repeat_words") > max_repeat_words * words)
    return scores.withColumn("base_failed", failed).withColumn(
        "kept", ~failed & (F.col("covered_words") <= max_covered * words) & (
            F.col("longest_repeat") <= max_longest * words))
