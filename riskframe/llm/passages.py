"""Passages that repeat across documents, by hashing short segments, lines or paragraphs.

Passages often begin and end inside a line, so texts are cut into segments of
some nine words by default. Units are normalised (lower case, white space
collapsed) and hashed. Of equal units the earliest in (document id, position)
order stays; the others go if they form a long enough passage together with
their neighbours. Offsets always refer to the original text.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest, xxh64_intdigest

#: What ends a unit, if it is a line or paragraph.
BREAKS = {"line": r"\n", "paragraph": r"\n\s*\n"}
#: A segment ends at a word whose hash is the least among so many words on either side.
REACH = 4
#: Distinct words whose hashes a task remembers.
REMEMBERED = 500_000


class _Hashes(dict):
    """Hash of each word in lower case."""
    def __missing__(self, word: str) -> int:
        if len(self) > REMEMBERED:
            self.clear()
        value = self[word] = xxh64_intdigest(word.lower())
        return value


def _segments(text: str, hashes: _Hashes) -> Iterator[tuple[int, int, int, int, bytes]]:
    """Stretches of some nine words. Where they end depends on the words nearby alone, so copies are cut alike."""
    parts = re.split(r"(\s+)", text)
    places = np.cumsum(np.fromiter(map(len, parts), np.int64, len(parts)))
    words = [i for i in range(0, len(parts), 2) if parts[i]]
    if not words:
        return
    values = np.array([hashes[parts[i]] for i in words], np.uint64)
    ends = places[words]
    starts = ends - np.array([len(parts[i]) for i in words])
    around = np.pad(values, REACH, constant_values=np.iinfo(np.uint64).max)
    least = np.lib.stride_tricks.sliding_window_view(around, 2 * REACH + 1).min(axis=1) == values
    cuts = np.flatnonzero(least[:-1]) + 1
    data = values.tobytes()
    for nth, (a, b) in enumerate(zip([0, *cuts.tolist()], [*cuts.tolist(), len(words)])):
        yield nth, int(starts[a]), int(ends[b - 1]), b - a, xxh3_128_digest(data[8 * a:8 * b])


def _blocks(text: str, ends: re.Pattern) -> Iterator[tuple[int, int, int, int, bytes]]:
    start, nth = 0, 0
    for stop in [*(m.span() for m in ends.finditer(text)), (len(text), len(text))]:
        words = text[start:stop[0]].lower().split()
        if words:
            yield nth, start, stop[0], len(words), xxh3_128_digest(" ".join(words))
            nth += 1
        start = stop[1]


def text_units(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", unit: str = "segment") -> DataFrame:
    """Return (id, nth, start, end, words, digest) for each unit with a word; nth counts these units from 0."""
    source = docs.filter(F.col(id_col).isNotNull() & F.col(text_col).isNotNull()).select(
        F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    kind = source.schema["id"].dataType.simpleString()

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        types = [pa.int32(), pa.int32(), pa.int32(), pa.int32(), pa.binary()]
        hashes, ends = _Hashes(), re.compile(BREAKS.get(unit, ""))
        units = (lambda text: _segments(text, hashes)) if unit == "segment" else (lambda text: _blocks(text, ends))
        for batch in batches:
            for at in range(0, len(batch), 500):
                part = batch.slice(at, 500)
                found = [(row, *u) for row, text in enumerate(part.column(1)) for u in units(text.as_py())]
                row, *columns = zip(*found) if found else [()] * 6
                yield pa.RecordBatch.from_arrays([
                    part.column(0).take(pa.array(row, pa.int32())), *(pa.array(c, t) for c, t in zip(columns, types))],
                    ["id", "nth", "start", "end", "words", "digest"])

    return source.mapInArrow(hashed, f"id {kind}, nth int, start int, end int, words int, digest binary")


def repeated_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", unit: str = "segment",
                      min_words: int = 20) -> DataFrame:
    """Return (id, start, end, words, kept_id, kept_start, kept_end) for each unit to remove.

    A unit goes if an earlier equal one exists and the stretch of such units
    around it has ``min_words`` words or more, so that single short lines which
    many texts share are left alone. Null texts and ids have no units; rows
    that repeat an id count as one document.
    """
    units = text_units(docs, id_col, text_col, unit)
    place = F.struct("id", "nth", "start", "end")
    firsts = units.groupBy("digest").agg(F.min(place).alias("kept"), F.max(place).alias("last")).filter("kept != last")
    later = units.join(firsts.select("digest", "kept"), "digest").filter(place != F.col("kept")).drop("digest").distinct()
    nth = Window.partitionBy("id").orderBy("nth")
    stretches = later.withColumn("stretch", F.col("nth") - F.row_number().over(nth))
    total = F.sum("words").over(Window.partitionBy("id", "stretch"))
    return stretches.withColumn("total", total).filter(F.col("total") >= min_words).select(
        "id", "start", "end", "words", F.col("kept.id").alias("kept_id"), F.col("kept.start").alias("kept_start"),
        F.col("kept.end").alias("kept_end"))


def remaining_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", unit: str = "segment",
                       min_words: int = 20) -> DataFrame:
    """Return (id, start, end, text) for each unit that stays, with its offsets in the original text."""
    gone = repeated_passages(docs, id_col, text_col, unit, min_words).select("id", "start")
    units = text_units(docs, id_col, text_col, unit).select("id", "start", "end").join(gone, ["id", "start"], "left_anti")
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("whole")).dropDuplicates(["id"])
    return units.join(texts, "id").select(
        "id", "start", "end", F.expr("substring(whole, start + 1, end - start)").alias("text"))
