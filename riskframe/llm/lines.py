"""Repeated and almost repeated lines across documents, by the runs of words that they share.

A line is dropped when an earlier line equals it, or turns into it by inserting,
deleting or replacing at most one word in ten (one word in lines under twenty).
Earlier means a smaller (document id, line number). Lines are compared in lower
case with white space collapsed.

Edits leave some of a line's blocks of six words alone. Each line therefore
looks for its blocks in the runs of other lines, and only for the rarest ones:
one more than it may have edits. Lines up to twelve words look for themselves
with one word left out.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from riskframe.session import stored

#: Words in a run. A run is known by the least hash of its sequences of ``GRAM`` words.
RUN_WORDS, GRAM = 6, 4
#: Lines up to this length also get a key per word left out.
SHORT_WORDS = 2 * RUN_WORDS
#: Up to so many places of lines are sent to every executor, about 30 MB; more are joined by shuffle.
BROADCAST_LINES = 1_000_000
#: Keys travel in packs, one per value of their first bits: ten, and more beyond so many words a pack.
PACK_BITS, PACK_WORDS = 10, 1 << 23
#: Each word flips one of 256 bits of its line's sketch, and another one each time that it repeats. An edit changes two at most.
SKETCH = ["bits0", "bits1", "bits2", "bits3"]
#: Lines with more words than that sketch has bits get a second one of so many bits.
LONG_WORDS, LONG_BITS = 64 * len(SKETCH), 2048
#: Characters that are split and hashed at a time; longer texts go alone.
CHARS = 1 << 19
#: Which characters are white space; none lies above U+3000.
_SPACES = np.array([chr(i).isspace() for i in range(0x3002)])
_BASE = 0x9E3779B97F4A7C15


def max_edits(words: int) -> int:
    """Words that may differ between a line of so many words and an earlier one."""
    return max(1, words // 10)


class Lines(NamedTuple):
    """Lines that have a word, of several texts. Texts and lines count from 0."""
    row: np.ndarray
    number: np.ndarray
    sizes: np.ndarray
    digest: np.ndarray
    #: Hash of each word of all lines, one after the other.
    hashes: np.ndarray


def _new_powers(base: int, n: int) -> np.ndarray:
    powers = np.full(n, base, np.uint64)
    powers[:1] = 1
    return np.multiply.accumulate(powers, out=powers)


_usual_powers = lru_cache(_new_powers)


def _powers(base: int, n: int) -> np.ndarray:
    """The first n powers, modulo 2^64; those for slices of usual size are kept."""
    return _usual_powers(base, 2 * CHARS)[:n] if n <= 2 * CHARS else _new_powers(base, n)


def _mixed(values: np.ndarray) -> np.ndarray:
    values = values * np.uint64(_BASE)
    values ^= values >> np.uint64(32)
    values *= np.uint64(_BASE)
    return values


def split_lines(texts: pa.Array) -> Lines:
    """Split texts into lines and words; words are hashed all at once, as polynomials over their characters."""
    parts = [text.lower() for text in texts.to_pylist()]
    chars = np.frombuffer("\n".join(parts).encode("utf-32-le", "surrogatepass"), np.uint32)
    edges = np.flatnonzero(np.diff(_SPACES.take(chars, mode="clip"), prepend=True, append=True))
    start, end = edges[::2], edges[1::2]
    sums = _mixed(chars.astype(np.uint64))
    sums *= _powers(_BASE, len(chars))
    sums = np.append(np.uint64(0), np.cumsum(sums, out=sums))
    hashes = _mixed((sums[end] - sums[start]) * _powers(pow(_BASE, -1, 1 << 64), len(chars))[start])
    line = np.searchsorted(np.flatnonzero(chars == ord("\n")), start)
    begins = np.flatnonzero(np.diff(line, prepend=-1))
    stops = np.append(begins[1:], len(line))[:len(begins)]
    data = memoryview(hashes.tobytes())
    digest = np.fromiter((xxh64_intdigest(data[8 * a:8 * b]) for a, b in zip(begins.tolist(), stops.tolist())),
                         np.uint64, len(begins))
    first_line = np.cumsum([0, *(part.count("\n") + 1 for part in parts)])
    row = np.searchsorted(first_line, line[begins], "right") - 1
    return Lines(row, line[begins] - first_line[row], stops - begins, digest, hashes)


def _slices(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """Parts of a batch whose texts (the last column) have about ``CHARS`` characters together."""
    group = np.cumsum(pc.binary_length(batch.column(batch.num_columns - 1)).to_numpy(zero_copy_only=False)) // CHARS
    cuts = np.flatnonzero(np.diff(group, prepend=-1)).tolist()
    for a, b in zip(cuts, [*cuts[1:], len(batch)]):
        yield batch.slice(a, b - a)


def deletion_keys(hashes: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(key, which line) of the word sequence without word i, for each i, and of the whole sequence, per short line.

    The hash is a polynomial over word hashes modulo 2^64, so that all n + 1
    keys of a line come from its running totals.
    """
    place = np.arange(SHORT_WORDS)
    inside = place < sizes[:, None]
    words = np.where(inside, hashes[np.where(inside, starts[:, None] + place, 0)], np.uint64(0))
    total = np.cumsum(words * _powers(_BASE, SHORT_WORDS + 1)[1:], axis=1, dtype=np.uint64)
    before = np.pad(total, ((0, 0), (1, 0)))[:, :-1]
    without = before + (total[:, -1:] - total) * np.uint64(pow(_BASE, -1, 1 << 64))
    return np.append(without[inside], total[:, -1]), np.append(np.nonzero(inside)[0], np.arange(len(sizes)))


def word_marks(hashes: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(mark, line) per word; a word's mark also depends on how often its line has had it before."""
    line = np.repeat(np.arange(len(sizes)), sizes)
    pairs = hashes + _mixed(line.astype(np.uint64))
    order = np.argsort(pairs)
    pairs = pairs[order]
    begins = np.flatnonzero(np.append(True, pairs[1:] != pairs[:-1])[:len(pairs)])
    before = np.arange(len(pairs)) - np.repeat(begins, np.diff(begins, append=len(pairs)))
    return _mixed(hashes[order] + _mixed(before.astype(np.uint64))), line[order]


def sketches(marks: np.ndarray, line: np.ndarray, lines: int, bits: int) -> np.ndarray:
    """So many bits per line, as whole numbers: which kinds of marks it has an odd number of."""
    kinds = line * bits + (marks % np.uint64(1 << 32) * np.uint64(bits) >> np.uint64(32)).astype(np.int64)
    odd = np.bincount(kinds, minlength=bits * lines) & 1
    return np.packbits(odd.astype(np.uint8)).view(np.int64).reshape(-1, bits // 64)


def long_sketches(marks: np.ndarray, line: np.ndarray, sizes: np.ndarray) -> pa.ListArray:
    """The second sketch of long lines; other lines have an empty one."""
    long = sizes > LONG_WORDS
    ends = np.cumsum(long)
    words = long[line]
    bits = sketches(marks[words], ends[line[words]] - 1, int(long.sum()), LONG_BITS)
    return pa.ListArray.from_arrays(pa.array(np.append(0, ends * (LONG_BITS // 64)).astype(np.int32)), pa.array(bits.ravel()))


def line_keys(hashes: np.ndarray, sizes: np.ndarray, own: bool = False) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(key, index of the line, whether the line looks for it) for every run, and every word left out of short lines.

    With ``own``, only the keys that lines look for.
    """
    starts = np.cumsum(sizes) - sizes
    short = np.flatnonzero(sizes <= SHORT_WORDS)
    if not len(hashes):
        return np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, bool)
    left_out, which = deletion_keys(hashes, starts[short], sizes[short])
    line = np.repeat(np.arange(len(sizes)), sizes)
    place = np.arange(len(hashes)) - starts[line]
    look = place % RUN_WORDS == 0
    whole = np.flatnonzero((place + RUN_WORDS <= sizes[line]) & (look | (not own)))
    line, look = line[whole], look[whole]
    grams = np.zeros(max(0, len(hashes) - GRAM + 1), np.uint64)
    for i in range(GRAM):
        grams = grams * np.uint64(_BASE) + hashes[i:len(grams) + i]
    grams = _mixed(grams)
    key = np.minimum.reduce([grams[whole + i] for i in range(RUN_WORDS - GRAM + 1)])
    new = look | np.append(True, (key[1:] != key[:-1]) | (line[1:] != line[:-1]))[:len(key)]
    return (np.append(left_out, key[new]), np.append(short[which], line[new]),
            np.append(np.ones(len(left_out), bool), look[new]))


def _line_places(docs: DataFrame, min_words: int) -> DataFrame:
    """Return (id, version, line, digest, spare, words) and the sketches per line.

    ``spare`` is the number of keys that a line need not look for; it is null
    for lines under ``min_words``.
    """
    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in (part for batch in batches for part in _slices(batch)):
            found = split_lines(part.column(2))
            key, owner, _ = line_keys(found.hashes, found.sizes, own=True)
            order = np.lexsort((key, owner))
            key, owner = key[order], owner[order]
            new = np.append(True, (key[1:] != key[:-1]) | (owner[1:] != owner[:-1]))[:len(key)]
            spare = np.bincount(owner[new], minlength=len(found.sizes)) - np.maximum(1, found.sizes // 10) - 1
            spare = np.where(found.sizes > SHORT_WORDS, np.maximum(0, spare), 0).astype(np.int32)
            row = pa.array(found.row)
            marks, line = word_marks(found.hashes, found.sizes)
            yield pa.RecordBatch.from_arrays([
                part.column(0).take(row), part.column(1).take(row), pa.array(found.number.astype(np.int32)),
                pa.array(found.digest.view(np.int64)), pa.array(spare, mask=found.sizes < min_words),
                pa.array(found.sizes.astype(np.int32)), long_sketches(marks, line, found.sizes),
                *(pa.array(bits) for bits in sketches(marks, line, len(found.sizes), 64 * len(SKETCH)).T.copy())],
                ["id", "version", "line", "digest", "spare", "words", "more_bits", *SKETCH])

    kind = docs.schema["id"].dataType.simpleString()
    return docs.mapInArrow(place, f"id {kind}, version long, line int, digest long, spare int, words int, "
                                  f"more_bits array<long>, {', '.join(f'{b} long' for b in SKETCH)}")


def _shared_keys(docs: DataFrame, min_words: int, more_bits: int) -> DataFrame:
    """Return (key, tag, looks, lines) for keys of at least two different lines; tag is the end of a line's digest.

    A key travels as eight bytes: 32 bits of the key, 31 of the digest, and
    whether the line looks for it. Of ``more_bits`` by which the packs' names
    grow, half make room for longer tags.
    """
    pack_bits, tag_bits = PACK_BITS + more_bits, 31 + more_bits // 2
    rest_bits = 63 - tag_bits
    rest, tag_mask = np.uint64(tag_bits + 1), np.uint64((1 << tag_bits) - 1)

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in (part for batch in batches for part in _slices(batch)):
            found = split_lines(part.column(0))
            once = np.zeros(len(found.sizes), bool)
            once[np.unique(found.digest, return_index=True)[1]] = True
            once &= found.sizes >= min_words
            key, owner, looks = line_keys(found.hashes[np.repeat(once, found.sizes)], found.sizes[once])
            tags = found.digest[once] & tag_mask
            code = (key << np.uint64(pack_bits) >> rest << rest) | tags[owner] << np.uint64(1) | looks
            packs = (key >> np.uint64(64 - pack_bits)).astype(np.uint16 if pack_bits <= 16 else np.uint32)
            order = np.argsort(packs, kind="stable")
            code, packs = code[order], packs[order]
            begins = np.flatnonzero(np.append(True, packs[1:] != packs[:-1])[:len(packs)])
            offsets = np.append(begins, len(packs)).astype(np.int32) * 8
            yield pa.RecordBatch.from_arrays([
                pa.array(packs[begins].astype(np.int32)),
                pa.BinaryArray.from_buffers(pa.binary(), len(begins), [None, pa.py_buffer(offsets), pa.py_buffer(code)])],
                ["pack", "codes"])

    def meet(table: pa.Table) -> pa.Table:
        code = np.sort(np.frombuffer(b"".join(table.column("codes").to_pylist()), np.uint64))
        code = code[np.append(code[1:] >> np.uint64(1) != code[:-1] >> np.uint64(1), True)]
        key = code >> rest
        group = np.cumsum(np.append(False, key[1:] != key[:-1]))
        lines = np.bincount(group)
        looks = (code & np.uint64(1)).astype(bool)
        shared = ((lines > 1) & (np.bincount(group, looks) > 0))[group]
        return pa.table({
            "key": key[shared].astype(np.int64) | table.column("pack")[0].as_py() << rest_bits,
            "tag": (code[shared] >> np.uint64(1) & tag_mask).astype(np.int64),
            "looks": looks[shared], "lines": lines[group][shared].astype(np.int32)})

    packed = docs.select("text").mapInArrow(pack, "pack int, codes binary")
    return packed.groupBy("pack").applyInArrow(meet, "key long, tag long, looks boolean, lines int")


def _line_texts(docs: DataFrame, wanted: DataFrame) -> DataFrame:
    """Return (digest, plain) for lines given by (digest, place); each text is split once, where it is read."""
    places = stored(wanted.select("digest", "place.*").groupBy("id", "version").agg(
        F.collect_list(F.struct("digest", "line")).alias("places")), "wanted-lines")
    lines = places.agg(F.sum(F.size("places"))).first()[0] or 0
    found = docs.join(F.broadcast(places) if lines <= BROADCAST_LINES else places, ["id", "version"])
    each = found.select(F.split("text", "\n").alias("parts"), "places").select("parts", F.explode("places").alias("at"))
    return each.select("at.digest", F.get("parts", F.col("at.line")).alias("plain")).dropDuplicates(["digest"])


def word_edits(a: list[str], b: list[str], most: int | None = None) -> int:
    """Least number of inserted, deleted or replaced words that turn ``a`` into ``b``.

    Stops once the number must pass ``most``, and returns one more than that.
    Columns of the distance table are kept as bits of whole numbers (Myers 1999, Hyyrö 2003).
    """
    least = min(len(a), len(b))
    head = next((i for i in range(least) if a[i] != b[i]), least)
    tail = next((i for i in range(least - head) if a[-1 - i] != b[-1 - i]), least - head)
    a, b = a[head:len(a) - tail], b[head:len(b) - tail]
    if not a or not b:
        return len(a) + len(b)
    places: dict[str, int] = {}
    for i, word in enumerate(a):
        places[word] = places.get(word, 0) | 1 << i
    every, last, edits = (1 << len(a)) - 1, 1 << (len(a) - 1), len(a)
    up, down = every, 0
    for left, word in zip(range(len(b) - 1, -1, -1), b):
        same = places.get(word, 0)
        across = (((same & up) + up) ^ up) | same
        more, less = down | ~(across | up), up & across
        edits += bool(more & last) - bool(less & last)
        if most is not None and edits - left > most:
            return most + 1
        more, less, same = more << 1 | 1, less << 1, same | down
        up, down = (less | ~(same | more)) & every, more & same & every
    return edits


def _verified(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    @lru_cache(200)
    def split(line: str) -> tuple[list[str], set[tuple[str, str, str]]]:
        words = line.lower().split()
        return words, set(zip(words, words[1:], words[2:]))

    def edits(line: str, earlier: str) -> int | None:
        (a, triples), (b, others) = split(line), split(earlier)
        most = max_edits(len(a))
        # An edit changes three sequences of three words at most.
        if (abs(len(a) - len(b)) <= most and max(len(triples - others), len(others - triples)) <= 3 * most
                and (n := word_edits(a, b, most)) <= most):
            return n

    for batch in batches:
        found = pa.array(map(edits, batch.column("plain").to_pylist(), batch.column("earlier_plain").to_pylist()), pa.int32())
        yield pa.RecordBatch.from_arrays([batch.column("digest"), batch.column("near"), found],
                                         ["digest", "near", "edits"]).filter(found.is_valid())


def _near_lines(docs: DataFrame, firsts: DataFrame, min_words: int) -> DataFrame:
    """(digest, near, edits) for each distinct line with an earlier line close to it; near is that line's place.

    Lines are first compared with the earliest line that has one of their keys,
    which settles large groups of near-copies in one step. Only lines still
    without a match are compared with all earlier lines that share a key. Pairs
    whose sketches differ too much are left out before any text is read.
    """
    words = firsts.agg(F.sum(F.col("words").cast("long"))).first()[0] or 0
    more_bits = max(0, words // PACK_WORDS >> PACK_BITS).bit_length()
    tag = F.col("digest").bitwiseAND((1 << 31 + more_bits // 2) - 1)
    tagged = firsts.filter("spare is not null").select("digest", "spare", tag.alias("tag"))
    common_first = Window.partitionBy("digest", "looks").orderBy(F.desc("lines"), "key")
    shared = stored(_shared_keys(docs, min_words, more_bits).join(tagged, "tag").select(
        "key", "digest", (F.col("looks") & (F.row_number().over(common_first) > F.col("spare"))).alias("chosen")), "line-keys")
    wanted = shared.filter("chosen").select("key").distinct()
    lines = stored(shared.join(wanted, "key", "left_semi").join(
        firsts.select("digest", "first", "words", "more_bits", *SKETCH), "digest"), "key-lines")
    looking = lines.filter("chosen").alias("x")
    place = firsts.schema["first"].dataType.simpleString()
    most = "greatest(1, x.words div 10)"
    changed = " + ".join(f"bit_count(x.{b} ^ y.{b})" for b in SKETCH)
    # Null if only one of the lines is long.
    more_changed = "aggregate(zip_with(x.more_bits, y.more_bits, (a, b) -> bit_count(a ^ b)), 0, (n, m) -> n + m)"
    possible = F.expr(f"x.key = y.key and y.first < x.first and abs(x.words - y.words) <= {most} and {changed} <= 2 * {most} "
                      f"and coalesce({more_changed}, 0) <= 2 * {most}")

    def pairs(looking: DataFrame, earlier: DataFrame) -> DataFrame:
        return stored(looking.join(earlier.alias("y"), possible).select(
            "x.digest", F.col("x.first").alias("place"), F.col("y.digest").alias("other"), F.col("y.first").alias("near")).distinct(), "line-pairs")

    def close(found: DataFrame) -> DataFrame:
        texts = stored(_line_texts(docs, found.select("digest", "place").union(found.select("other", "near")).distinct()), "line-texts")
        both = found.join(texts, "digest").join(
            texts.select(F.col("digest").alias("other"), F.col("plain").alias("earlier_plain")), "other")
        checked = both.select("digest", "near", "plain", "earlier_plain").mapInArrow(
            _verified, f"digest long, near {place}, edits int")
        return stored(checked.groupBy("digest").agg(F.min(F.struct("near", "edits")).alias("e")).select("digest", "e.*"), "near-lines")

    earliest = lines.groupBy("key").agg(F.min(F.struct("first", "digest", "words", "more_bits", *SKETCH)).alias("e")).select("key", "e.*")
    settled = close(pairs(looking, earliest))
    return settled.union(close(pairs(looking.join(settled.select("digest"), "digest", "left_anti").alias("x"), lines)))


def _repeated(docs: DataFrame, id_col: str, text_col: str, min_words: int) -> DataFrame:
    """Return (id, version, line, kept, edits) per line to drop; version tells texts with the same id apart."""
    texts = docs.filter(F.col(id_col).isNotNull() & F.col(text_col).isNotNull()).select(
        F.col(id_col).alias("id"), F.xxhash64(F.col(text_col).cast("string")).alias("version"),
        F.col(text_col).cast("string").alias("text"))
    places = stored(_line_places(texts, min_words), "lines")
    here = F.struct("id", "version", "line")
    firsts = stored(places.groupBy("digest").agg(
        F.min(here).alias("first"), F.max(here).alias("last"), *(F.max(c).alias(c) for c in ["spare", "words", "more_bits", *SKETCH])).withColumn(
        "repeated", F.col("first") != F.col("last")).drop("last"), "distinct-lines")
    near = _near_lines(texts, firsts, min_words)
    drops = firsts.select("digest", "first", "repeated").join(near, "digest", "left").filter("near is not null or repeated")
    again = here != F.col("first")
    return places.select("id", "version", "line", "digest").join(drops, "digest").filter(again | F.col("near").isNotNull()).select(
        "id", "version", "line", F.when(again, F.col("first")).otherwise(F.col("near")).alias("kept"),
        F.when(again, 0).otherwise(F.col("edits")).alias("edits")).distinct()


def repeated_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", min_words: int = 5) -> DataFrame:
    """Return a row per line to drop: (id, line, kept_id, kept_line, edits).

    Every line that has a word is compared for equality. Lines of at least
    ``min_words`` words are also dropped when an earlier one is within
    ``max_edits``. The kept line is the earliest equal one, or else an earlier
    one that is close. Null texts have no lines and rows without an id are left
    alone. Rows that repeat both id and text count as one document; different
    texts with the same id are different documents.
    """
    return _repeated(docs, id_col, text_col, min_words).select(
        "id", "line", F.col("kept.id").alias("kept_id"), F.col("kept.line").alias("kept_line"), "edits")


def drop_repeated_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", min_words: int = 5) -> DataFrame:
    """Return ``docs`` without their repeated lines; the columns stay as they are.

    A document whose last line with a word goes this way is left out. Documents
    that had no text to begin with stay.
    """
    gone = _repeated(docs, id_col, text_col, min_words).groupBy(
        F.col("id").alias("__gone_id"), F.col("version").alias("__gone_version")).agg(F.collect_set("line").alias("__gone"))
    version = F.xxhash64(F.col(text_col).cast("string"))
    joined = docs.join(gone, (F.col(id_col) == F.col("__gone_id")) & (version == F.col("__gone_version")), "left")
    left = F.array_join(F.filter(F.split(F.col(text_col), "\n"), lambda _, i: ~F.array_contains("__gone", i)), "\n")
    text = F.when(F.col("__gone").isNull(), F.col(text_col)).otherwise(left)
    return joined.withColumn(text_col, text).filter(
        F.col("__gone").isNull() | F.col(text_col).rlike(r"[^\s\p{Z}]")).select(*(F.col(f"`{c}`") for c in docs.columns))
