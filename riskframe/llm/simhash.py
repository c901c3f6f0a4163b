"""Near-copies of documents by 64-bit SimHash fingerprints.

Two fingerprints link when they differ in at most ``max_bits`` bits. If the 64
bits are cut into a ring of segments, such a pair has a starting segment from
which every chain of consecutive segments keeps its cumulative difference
within its proportional share of ``max_bits`` (pigeonring principle). The
first segments of that chain have a share below one bit, so they are equal and
serve as a join key; the longer chains prune candidates before the full
Hamming distance is looked at.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from riskframe.llm.components import connected_components
from riskframe.llm.rows import row_key
from riskframe.session import checkpointed

BITS = 64


def fingerprint(text: str | None, width: int = 3, seed: int = 42) -> int:
    """SimHash of the word shingles of ``text``, repeats included, as an unsigned integer.

    ASCII letters are lower-cased and words are split at ASCII white space. A
    text of fewer words than ``width`` is one shingle; one without words is 0.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    runs = map(b" ".join, zip(*(words[i:] for i in range(width)))) if len(words) >= width else [b" ".join(words)]
    hashes = np.fromiter(map(xxh64_intdigest, runs, repeat(seed)), np.uint64)
    ones = np.zeros(BITS, np.int64)
    for at in range(0, len(hashes), 65_536):
        part = hashes[at:at + 65_536].view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(ones * 2 > len(hashes), bitorder="little").view(np.uint64)[0])


def fingerprints(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", width: int = 3) -> DataFrame:
    """Return (id, fingerprint) per row of ``docs``; the fingerprint's 64 bits are stored in a signed long."""
    source = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))

    def mark(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = np.fromiter((fingerprint(text.as_py(), width) for text in batch.column(1)), np.uint64, len(batch))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(values.view(np.int64))], ["id", "fingerprint"])

    return source.mapInArrow(mark, f"id {source.schema['id'].dataType.simpleString()}, fingerprint long")


def _ring(segments: int) -> list[int]:
    """The bit mask of each of ``segments`` nearly equal parts of a fingerprint."""
    cuts = [round(BITS * i / segments) for i in range(segments + 1)]
    return [(1 << b) - (1 << a) for a, b in zip(cuts, cuts[1:])]


def _signed(mask: int) -> int:
    return mask - (1 << BITS) if mask >> (BITS - 1) else mask


def _chain(masks: list[int], start: int, length: int) -> int:
    return _signed(sum(masks[(start + i) % len(masks)] for i in range(length)))


def near_links(prints: DataFrame, max_bits: int = 2, segments: int = 7, pair_limit: int = 64) -> DataFrame:
    """Links (a, b) that connect all distinct fingerprints within ``max_bits`` (1 or 2) of each other.

    ``prints`` holds distinct values in column ``fingerprint``. Buckets of up
    to ``pair_limit`` fingerprints that agree on a chain's equal segments are
    paired and checked chain by chain. The members of larger buckets are not
    paired: each is listed under itself and its 64 one-bit changes. Any two
    within two bits share an entry, and each entry links its members to the
    least one (for a bound of one bit, only to a member that is the entry
    itself). That gives the same components from rows in proportion to the
    members.
    """
    if max_bits not in (1, 2) or segments <= max_bits:
        raise ValueError("max_bits must be 1 or 2, and segments more than that")
    masks = _ring(segments)
    exact = (segments - 1) // max_bits
    value = F.col("fingerprint")
    keyed = prints.select(value, F.explode(F.array(*(
        F.struct(F.lit(i).alias("start"), value.bitwiseAND(F.lit(_chain(masks, i, exact))).alias("part"))
        for i in range(segments)))).alias("key")).select("fingerprint", "key.start", "key.part")
    sizes = keyed.groupBy("start", "part").agg(F.count("*").alias("members")).filter("members > 1")
    shared = checkpointed(keyed.join(sizes, ["start", "part"]))

    small = shared.filter(F.col("members") <= pair_limit)
    pairs = small.alias("x").join(small.alias("y"), ["start", "part"]).filter("x.fingerprint < y.fingerprint").select(
        "start", F.col("x.fingerprint").alias("a"), F.col("y.fingerprint").alias("b"))
    differing = F.col("a").bitwiseXOR(F.col("b"))
    within = F.lit(False)
    for i in range(segments):
        chain = F.col("start") == i
        for length in range(exact + 1, segments + 1):
            budget = length * max_bits // segments
            chain &= F.bit_count(differing.bitwiseAND(F.lit(_chain(masks, i, length)))) <= budget
        within |= chain
    links = pairs.filter(within).filter(F.bit_count(differing) <= max_bits).select("a", "b")

    crowded = shared.filter(F.col("members") > pair_limit).select("fingerprint").distinct()
    changes = F.array(F.lit(0).cast("long"), *(F.lit(_signed(1 << bit)) for bit in range(BITS)))
    entries = crowded.select(value, F.explode(changes).alias("change")).select(
        value, value.bitwiseXOR(F.col("change")).alias("entry"), (F.col("change") == 0).alias("own"))
    meeting = F.min("fingerprint") if max_bits == 2 else F.min(F.when(F.col("own"), F.col("fingerprint")))
    hubs = entries.groupBy("entry").agg(meeting.alias("hub"), F.count("*").alias("n")).filter("n > 1")
    hubbed = entries.join(hubs, "entry").filter("fingerprint != hub").select(
        F.col("fingerprint").alias("a"), F.col("hub").alias("b"))
    return links.union(hubbed).distinct()


def near_copy_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", width: int = 3,
                     max_bits: int = 2) -> DataFrame:
    """Return (id, fingerprint, component) per row: component is the least id reachable over near-copies.

    Documents with equal fingerprints collapse to one before the search, so a
    large group of copies costs one row. Null and blank texts have fingerprint
    0 and group like any other; rows that repeat an id are returned each; an
    empty table gives an empty result. Other columns of ``docs`` are ignored.
    """
    marked = checkpointed(fingerprints(docs, id_col, text_col, width))
    firsts = checkpointed(marked.groupBy("fingerprint").agg(F.min("id").alias("first")))
    found = connected_components(near_links(firsts.select("fingerprint"), max_bits), "a", "b")
    linked = firsts.join(found, firsts["fingerprint"] == found["node"]).select("fingerprint", "first", "component")
    least = linked.groupBy("component").agg(F.min("first").alias("least"))
    linked = linked.join(least, "component").select(F.col("fingerprint").alias("linked"), "least")
    groups = firsts.join(linked, F.col("fingerprint") == F.col("linked"), "left").select(
        F.col("fingerprint").alias("of"), F.coalesce("least", "first").alias("component"))
    return marked.join(groups, F.col("fingerprint") == F.col("of")).select("id", "fingerprint", "component")


def keep_one_of_each_group(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", width: int = 3,
                           max_bits: int = 2) -> DataFrame:
    """Return ``docs`` with the least id of each group of near-copies, one row for each.

    Different texts that share an id are different documents. Rows without an
    id cannot be told apart and are kept.
    """
    named = docs.filter(F.col(id_col).isNotNull()).withColumn("__key", row_key(id_col, text_col))
    groups = near_copy_groups(named.select("__key", F.col(text_col).alias("text")), "__key", "text", width, max_bits)
    extra = groups.filter("id != component").select(F.col("id").alias("__copy")).distinct()
    rest = named.join(extra, F.col("__key") == F.col("__copy"), "left_anti")
    return rest.dropDuplicates(["__key"]).drop("__key").union(docs.filter(F.col(id_col).isNull()))
