"""Find benchmark items inside documents, allowing for small edits.

An item of ``n`` characters may differ from its copy by a budget of ``k``
edits. Cut into k + 1 pieces, at least one piece survives any k edits
unchanged, so an exact search for pieces finds every candidate. Candidates are
verified with Myers' bit-parallel edit distance. Items are searched in blocks
of bounded size; each block goes over all documents.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskframe.llm.rows import row_key

#: Characters of benchmark text searched in one pass over the documents; the automaton takes about 100 times that.
BLOCK_CHARS = 2_000_000


def plain(text: str | None) -> str:
    """Lower case, with each run of white space as one space."""
    return " ".join((text or "").lower().split())


def myers(pattern: str, text: str, budget: int) -> tuple[int, int] | None:
    """(distance, end) of the best match of ``pattern`` anywhere in ``text`` within ``budget`` edits, or None.

    Of equal distances the first end counts. One step per character of text;
    the pattern's column of the edit table is held in the bits of two integers.
    """
    m = len(pattern)
    where: dict[str, int] = {}
    for i, char in enumerate(pattern):
        where[char] = where.get(char, 0) | 1 << i
    full, top = (1 << m) - 1, 1 << (m - 1)
    up, down, distance = full, 0, m
    best = (m, 0)
    for end, char in enumerate(text, 1):
        equal = where.get(char, 0)
        diagonal = (((equal & up) + up) ^ up) | equal | down
        right, left = down | ~(diagonal | up) & full, up & diagonal
        distance += (right & top != 0) - (left & top != 0)
        right, left = right << 1 & full, left << 1 & full
        up, down = left | ~(diagonal | right) & full, right & diagonal
        if distance < best[0]:
            best = (distance, end)
    return best if best[0] <= budget else None


class PieceSearch:
    """Finds a block of items in texts."""

    def __init__(self, items: list[tuple[object, str]], edit_share: float):
        self.items = [(item, text, int(len(text) * edit_share)) for item, text in items]
        pieces: dict[str, list[tuple[int, int]]] = {}
        for number, (_, text, budget) in enumerate(self.items):
            cuts = [len(text) * i // (budget + 1) for i in range(budget + 2)]
            for a, b in zip(cuts, cuts[1:]):
                pieces.setdefault(text[a:b], []).append((number, a))
        self.automaton = ahocorasick.Automaton()
        for piece, uses in pieces.items():
            self.automaton.add_word(piece, (len(piece), uses))
        self.automaton.make_automaton()

    def find(self, text: str) -> Iterator[tuple[object, int, int, int]]:
        """Yield (item, start, end, distance) of the best match of each item found in ``text``."""
        starts: dict[int, set[int]] = {}
        for last, (length, uses) in self.automaton.iter(text):
            for number, offset in uses:
                starts.setdefault(number, set()).add(last + 1 - length - offset)
        for number, found in starts.items():
            item, wanted, budget = self.items[number]
            if (at := text.find(wanted)) >= 0:
                yield item, at, at + len(wanted), 0
                continue
            best = None
            for a, b in _windows(sorted(found), len(wanted), budget, len(text)):
                match = myers(wanted, text[a:b], budget if best is None else best[0] - 1)
                if match:
                    best = match[0], a, a + match[1]
            if best:
                distance, a, end = best
                back = myers(wanted[::-1], text[a:end][::-1], distance)
                yield item, end - back[1], end, distance


def _windows(starts: list[int], length: int, budget: int, end: int) -> Iterator[tuple[int, int]]:
    """Stretches of text that hold a match starting within ``budget`` of one of ``starts``; near ones are merged."""
    a, b = starts[0], starts[0]
    for start in [*starts[1:], None]:
        if start is not None and start - b <= 2 * budget:
            b = start
            continue
        yield max(0, a - budget), min(end, b + length + budget)
        a = b = start


def _blocks(benchmark: DataFrame, item_col: str, text_col: str, min_chars: int) -> Iterator[list[tuple[object, str]]]:
    block, size = [], 0
    for item, text in benchmark.select(item_col, F.col(text_col).cast("string")).toLocalIterator():
        text = plain(text)
        if len(text) >= min_chars:
            block.append((item, text))
            size += len(text)
        if size >= BLOCK_CHARS:
            yield block
            block, size = [], 0
    if block:
        yield block


def benchmark_matches(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                      item_col: str = "item_id", item_text_col: str = "text", edit_share: float = 0.05,
                      min_chars: int = 40) -> DataFrame:
    """Return (id, item, start, end, distance) for each benchmark item found in a document.

    ``edit_share`` of an item's characters may differ. Offsets count characters
    of the document in lower case with white space collapsed. Items below
    ``min_chars`` characters are too short to tell a leak from ordinary prose
    and match nothing; so do null texts. Repeated items and documents are
    reported each. An empty table on either side gives an empty result.
    """
    source = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    id_type = source.schema["id"].dataType.simpleString()
    item_type = benchmark.schema[item_col].dataType.simpleString()
    columns = f"id {id_type}, item {item_type}, start int, end int, distance int"
    arrow_item = {"bigint": pa.int64(), "int": pa.int32(), "string": pa.string()}[item_type]

    def search(block):
        shared = source.sparkSession.sparkContext.broadcast(block)

        def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            finder = PieceSearch(shared.value, edit_share)
            for batch in batches:
                rows, found = [], []
                for row, text in enumerate(batch.column(1)):
                    for match in finder.find(plain(text.as_py())):
                        rows.append(row)
                        found.append(match)
                item, start, end, distance = zip(*found) if found else ((), (), (), ())
                yield pa.RecordBatch.from_arrays([
                    batch.column(0).take(pa.array(rows, pa.int32())), pa.array(item, arrow_item),
                    *(pa.array(x, pa.int32()) for x in (start, end, distance))],
                    ["id", "item", "start", "end", "distance"])

        return source.mapInArrow(find, columns)

    parts = [search(block) for block in _blocks(benchmark, item_col, item_text_col, min_chars)]
    return reduce(DataFrame.union, parts) if parts else source.sparkSession.createDataFrame([], columns)


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                      **options) -> DataFrame:
    """Return the rows of ``docs`` in which no benchmark item is found. Takes the options of `benchmark_matches`."""
    key = row_key(id_col, text_col)
    searched = docs.filter(F.col(id_col).isNotNull()).select(key.alias("key"), F.col(text_col).alias("text"))
    found = benchmark_matches(searched, benchmark, "key", "text", **options).select(F.col("id").alias("__leaky")).distinct()
    return docs.join(found, key == F.col("__leaky"), "left_anti")
