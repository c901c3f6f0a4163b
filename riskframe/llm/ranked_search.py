"""Ranked lexical search: the best documents for each query text, without scoring most of the others.

Documents are read once and reduced to their counts of query terms. Groups of
them (shards) then get one posting list per term with the impact of the term
on each document, and a sparse table over each list that answers range-maximum
questions. For a query, the sum of the lists' maxima in an interval of
documents bounds every score in it. The interval with the greatest bound is
split at its document of greatest impact, which is scored, until no interval
left can hold a better document than those found.

The score of a term is its weight, from the share of documents that hold it,
times a saturating function of its count, dampened in documents longer than
the average. All of it is integer arithmetic, so results do not depend on order.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from functools import reduce
from math import floor, log

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from riskframe.session import stored

#: Distinct terms of the queries that are searched in one pass over the documents.
BLOCK_TERMS = 200_000
#: Documents in a shard.
SHARD = 8192
#: Intervals of a query that are split at once.
STEP = 64
#: ASCII letters and digits and all other characters from U+0080 on make terms; only A-Z change case.
_TERM_BYTES = bytes(c if c > 127 or chr(c).isalnum() else 32 for c in range(256)).lower()


def terms(text: pa.StringScalar) -> list[bytes]:
    """Terms of a text in order, as UTF-8 bytes; none for null."""
    data = text.as_buffer()
    return data.to_pybytes().translate(_TERM_BYTES).split() if data is not None else []


def impacts(weights: np.ndarray, counts: np.ndarray, lengths: np.ndarray, documents: int, total: int) -> np.ndarray:
    """What a term adds to a document's score. ``total`` is the number of terms in all ``documents``."""
    dampening = 10 + 90 * lengths * documents // total
    return weights * (1_000_000_000 * counts // (1000 * counts + 8 * dampening))


class Shard:
    """Posting lists of a group of documents, numbered from 0, with a range-maximum table over them."""

    def __init__(self, term: np.ndarray, doc: np.ndarray, impact: np.ndarray, size: int):
        order = np.lexsort((doc, term))
        self.size, self.doc, self.impact = size, doc[order], np.append(impact[order], 0)
        self.keys = term[order] * size + self.doc
        lists = np.bincount(term) if len(term) else np.zeros(1, np.int64)
        best = np.arange(len(self.doc), dtype=np.int32)
        self.best = [best]  # best[j][i]: place of the first greatest impact among the 2^j postings from i on
        for level in range(int(lists.max()).bit_length() - 1):
            left, right = best[:-(1 << level)], best[1 << level:]
            best = np.append(np.where(self.impact[right] > self.impact[left], right, left), best[len(left):])
            self.best.append(best)
        self.best = np.stack(self.best)

    def _greatest(self, low: np.ndarray, high: np.ndarray) -> np.ndarray:
        """Places of the greatest impacts in [low, high), or the empty place at the end."""
        length = high - low
        level = np.maximum(np.frexp(length)[1] - 1, 0)
        some = length > 0
        first = self.best[level, np.where(some, low, 0)]
        second = self.best[level, np.where(some, high - (1 << level), 0)]
        return np.where(some, np.where(self.impact[second] > self.impact[first], second, first), len(self.doc))

    def top(self, query: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """(documents, scores) of the ``k`` best documents for the terms in ``query``, ties to the lesser number."""
        low = np.searchsorted(self.keys, query * self.size)[None, :]
        high = np.searchsorted(self.keys, (query + 1) * self.size)[None, :]
        held = (high > low)[0]
        query, low, high = query[held], low[:, held], high[:, held]
        docs, scores = np.zeros(0, np.int64), np.zeros(0, np.int64)
        start, least, last = np.zeros(1, np.int64), 1, self.size
        if not len(query) or not len(self.doc):
            return docs, scores
        peak = self._greatest(low, high)
        bound = self.impact[peak].sum(axis=1)
        while len(bound):
            # Of equal bounds the leftmost interval first: ties go to the lesser document.
            now = np.lexsort((start, -bound))[:STEP] if len(bound) > 1 else np.zeros(1, np.int64)
            rest = np.ones(len(bound), bool)
            rest[now] = False
            highest = self.impact[peak[now]].argmax(axis=1)
            split = self.doc[peak[now, highest]].astype(np.int64)
            left = np.searchsorted(self.keys, query * self.size + split[:, None])
            hit = (left < high[now]) & (self.doc[np.minimum(left, len(self.doc) - 1)] == split[:, None])
            docs = np.append(docs, split)
            scores = np.append(scores, np.where(hit, self.impact[left], 0).sum(axis=1))
            order = np.lexsort((docs, -scores))[:k]
            docs, scores = docs[order], scores[order]
            if len(docs) == k:
                least, last = scores[-1], docs[-1]
            new_low, new_high = np.concatenate([low[now], left + hit]), np.concatenate([left, high[now]])
            new_start, new_peak = np.concatenate([start[now], split + 1]), self._greatest(new_low, new_high)
            start, low, high, peak = (np.concatenate([a[rest], b]) for a, b in (
                (start, new_start), (low, new_low), (high, new_high), (peak, new_peak)))
            bound = np.concatenate([bound[rest], self.impact[new_peak].sum(axis=1)])
            open_ = (bound > least) | (bound == least) & (start < last)
            start, low, high, peak, bound = start[open_], low[open_], high[open_], peak[open_], bound[open_]
        return docs, scores


def _blocks(queries: DataFrame, item_col: str, text_col: str) -> Iterator[tuple[list, list[list[int]], dict[bytes, int]]]:
    """(items, their distinct terms as numbers, the number of each term) in blocks of bounded size."""
    items, wanted, numbers = [], [], {}
    for item, text in queries.select(item_col, F.col(text_col).cast("string")).toLocalIterator():
        items.append(item)
        wanted.append([numbers.setdefault(t, len(numbers)) for t in dict.fromkeys(terms(pa.scalar(text, pa.string())))])
        if len(numbers) >= BLOCK_TERMS:
            yield items, wanted, numbers
            items, wanted, numbers = [], [], {}
    if items:
        yield items, wanted, numbers


def best_documents(docs: DataFrame, queries: DataFrame, k: int = 10, id_col: str = "doc_id", text_col: str = "text",
                   item_col: str = "item_id", item_text_col: str = "text") -> DataFrame:
    """Return (item, rank, id, score): the ``k`` documents with the highest score above 0 for each query text.

    Ranks count from 1; equal scores go to the lesser id. A term counts once per
    query. Null texts have no terms; documents without an id take no part.
    Documents that repeat an id, and queries that repeat an item, are ranked
    each. An empty table on either side gives an empty result.
    """
    spark = docs.sparkSession
    source = docs.filter(F.col(id_col).isNotNull()).select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    id_type, item_type = source.schema["id"].dataType.simpleString(), queries.schema[item_col].dataType.simpleString()
    arrow_item = to_arrow_type(queries.schema[item_col].dataType)
    columns = f"item {item_type}, rank int, id {id_type}, score long"

    def search(items: list, wanted: list[list[int]], numbers: dict[bytes, int]) -> DataFrame:
        vocabulary = spark.sparkContext.broadcast(numbers)

        def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            known = vocabulary.value
            for batch in batches:
                lengths, ends, found, counts = [], [0], [], []
                for text in batch.column(1):
                    words = terms(text)
                    seen = Counter(map(known.get, words))
                    seen.pop(None, None)
                    lengths.append(len(words))
                    found += seen.keys()
                    counts += seen.values()
                    ends.append(len(found))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0), pa.array(lengths, pa.int64()),
                     *(pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(x, pa.int32())) for x in (found, counts))],
                    ["id", "length", "terms", "counts"])

        counted = stored(source.mapInArrow(count, f"id {id_type}, length long, terms array<int>, counts array<int>"), "term-counts")
        documents, total = counted.filter("length > 0").agg(F.count("*"), F.sum("length")).first()
        holding = {t: n for t, n in counted.select(F.explode("terms").alias("t")).groupBy("t").count().collect()}
        weights = np.array([floor(1000 * log((2 * documents + 2) / (2 * holding.get(t, 0) + 1))) for t in range(len(numbers))], np.int64)
        shared = spark.sparkContext.broadcast((items, [np.array(x, np.int64) for x in wanted], weights))

        def shard(part: pa.Table) -> Iterator[pa.RecordBatch]:
            items, wanted, weights = shared.value
            part = part.take(pc.sort_indices(part.column("id"))).combine_chunks()
            ids, length = part.column("id").combine_chunks(), part.column("length").to_numpy()
            term, times = (pc.list_flatten(part.column(c)).to_numpy().astype(np.int64) for c in ("terms", "counts"))
            doc = np.repeat(np.arange(len(part)), pc.list_value_length(part.column("terms")).to_numpy())
            index = Shard(term, doc, impacts(weights[term], times, length[doc], documents, total), len(part))
            for number, query in enumerate(wanted):
                best, scores = index.top(query, k)
                if len(best):
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([number] * len(best), pa.int32()), pa.array([items[number]] * len(best), arrow_item),
                         ids.take(pa.array(best)), pa.array(scores)], ["number", "item", "id", "score"])

        def shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            held, size = [], 0
            for batch in batches:
                for at in range(0, len(batch), SHARD):
                    held.append(batch.slice(at, SHARD))
                    size += len(held[-1])
                    if size >= SHARD:
                        yield from shard(pa.Table.from_batches(held))
                        held, size = [], 0
            if size:
                yield from shard(pa.Table.from_batches(held))

        found = counted.filter("size(terms) > 0").mapInArrow(shards, f"number int, item {item_type}, id {id_type}, score long")
        rank = F.row_number().over(Window.partitionBy("number").orderBy(F.desc("score"), "id"))
        return found.withColumn("rank", rank).filter(F.col("rank") <= k).select("item", "rank", "id", "score")

    parts = [search(*block) for block in _blocks(queries, item_col, item_text_col)]
    return reduce(DataFrame.union, parts) if parts else spark.createDataFrame([], columns)
