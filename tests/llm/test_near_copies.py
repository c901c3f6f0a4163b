"""Near-copies and repeated lines or passages against brute force. All texts are made up for the tests."""

import random
from itertools import combinations
from types import SimpleNamespace
from unittest import mock

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from riskframe.llm import decontaminate, lines, passages, quality, simhash
from riskframe.llm.components import connected_components

WORDS = [f"w{i}" for i in range(60)]


def _groups(nodes, links):
    root = {n: n for n in nodes}

    def top(n):
        while root[n] != n:
            n = root[n]
        return n
    for a, b in links:
        a, b = sorted((top(a), top(b)))
        root[b] = a
    return {n: top(n) for n in nodes}


def test_components_of_chains_stars_and_cycles(spark):
    links = [(i, i + 1) for i in range(1, 30)] + [(100, 100 + i) for i in range(1, 20)] + [(50, 51), (51, 52), (52, 50), (7, 7)]
    found = connected_components(spark.createDataFrame(links, "a long, b long"), "a", "b").collect()
    nodes = {n for link in links for n in link}
    assert {r.node: r.component for r in found} == _groups(nodes, links)
    assert len(found) == len(nodes)
    assert connected_components(spark.createDataFrame([], "a long, b long"), "a", "b").count() == 0


@pytest.mark.parametrize("max_bits,pair_limit", [(2, 64), (2, 1), (1, 64), (1, 1)])
def test_links_connect_all_close_fingerprints(spark, max_bits, pair_limit):
    rng = random.Random(max_bits)
    values = set()
    for _ in range(12):
        centre = rng.getrandbits(64)
        values |= {centre} | {centre ^ (1 << rng.randrange(64)) ^ (1 << rng.randrange(64)) for _ in range(12)}
    signed = sorted(v - (1 << 64) if v >> 63 else v for v in values)
    close = [(a, b) for a, b in combinations(signed, 2) if ((a ^ b) & (1 << 64) - 1).bit_count() <= max_bits]
    found = simhash.near_links(spark.createDataFrame([(v,) for v in signed], "fingerprint long"), max_bits,
                               pair_limit=pair_limit).collect()
    assert {(min(a, b), max(a, b)) for a, b in found} <= set(close)
    assert _groups(signed, [tuple(r) for r in found]) == _groups(signed, close)


def test_near_copy_groups_with_odd_rows(spark):
    rng = random.Random(1)
    base = " ".join(rng.choices(WORDS, k=400))
    rows = [(5, base), (3, base.upper()), (9, base + " extra"), (4, None), (2, "  \n"), (7, "one two"), (8, "ONE\ttwo"),
            (7, "one two"), (None, "lone text here")]
    docs = spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, text string, component string")
    found = {(r.id, r.component) for r in simhash.near_copy_groups(docs).collect()}
    assert {(5, 3), (3, 3), (4, 2), (2, 2), (7, 7), (8, 7)} <= found
    kept = simhash.keep_one_of_each_group(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id or 0 for r in kept.collect()) == sorted({c or 0 for i, c in found})
    assert simhash.near_copy_groups(docs.limit(0)).count() == 0


def _edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row = row, [i]
        for j, y in enumerate(b, 1):
            row.append(min(last[j] + 1, row[-1] + 1, last[j - 1] + (x != y)))
    return row[-1]


def _brute_lines(docs, min_words=5):
    seen, out = [], set()
    for doc, text in sorted(d for d in docs if d[1]):
        for n, line in enumerate(text.split("\n")):
            words = line.lower().split()
            if words:
                if any(words == other or min(len(words), len(other)) >= min_words and
                       _edits(words, other) <= max(1, len(words) // 10) for other in seen):
                    out.add((doc, n))
                seen.append(words)
    return out


def test_repeated_lines_match_all_pairs(spark):
    rng = random.Random(3)
    pool = [rng.choices(WORDS, k=rng.choice([1, 4, 6, 11, 12, 20, 40])) for _ in range(30)]
    docs = []
    for doc in range(60):
        text = []
        for _ in range(rng.randrange(6)):
            words, change = list(rng.choice(pool)), rng.randrange(5)
            at = rng.randrange(len(words))
            words[at:at + (change in (1, 2))] = [rng.choice(WORDS)] if change in (2, 3) else [] if change == 1 else []
            text.append("  ".join(words).title())
        docs.append((doc, "\n".join(text) if doc % 9 else None))
    table = spark.createDataFrame([(*d, "x") for d in docs], "doc_id long, text string, line string")
    found = lines.repeated_lines(table).collect()
    assert {(r.id, r.line) for r in found} == _brute_lines(docs)
    assert all((r.kept_id, r.kept_line) < (r.id, r.line) for r in found)
    assert lines.repeated_lines(table.limit(0)).count() == 0


def test_lines_with_more_changes_the_longer_they_are(spark):
    rng = random.Random(4)
    docs = []
    for base in range(40):
        words = [f"w{rng.randrange(5000)}" for _ in range(rng.choice([5, 7, 9, 10, 11, 19, 20, 35, 60, 120]))]
        for copy in range(4):
            changed = list(words)
            for _ in range(rng.randrange(len(words) // 10 + 3) if copy else 0):
                at, change = rng.randrange(len(changed)), rng.randrange(3)
                changed[at:at + (change > 0)] = [f"w{rng.randrange(5000)}"] if change < 2 else []
            docs.append((base + 40 * copy, " ".join(changed)))
    found = lines.repeated_lines(spark.createDataFrame(docs, "doc_id long, text string")).collect()
    assert {(r.id, r.line) for r in found} == _brute_lines(docs)
    assert max(r.edits for r in found) > 5


def test_lines_are_split_as_python_splits_them():
    texts = ["", " \n", "One  two\n\n\tTHREE\u3000four\x1c", "\n", "ÄÖ İx\u2003y \r\nend", "one two", "x" * 3000 + " y"]
    found = lines.split_lines(pa.array(texts))
    expected = [(row, number, line.lower().split()) for row, text in enumerate(texts)
                for number, line in enumerate(text.split("\n")) if line.split()]
    assert list(zip(found.row, found.number, found.sizes)) == [(r, n, len(words)) for r, n, words in expected]
    words = [w for _, _, line in expected for w in line]
    assert len(set(words)) == len(set(found.hashes.tolist())) == len(set(zip(words, found.hashes.tolist())))
    assert found.digest[0] == found.digest[-2] and len(set(found.digest.tolist())) == len(expected) - 1


def test_texts_that_share_an_id_lose_only_their_own_lines(spark):
    docs = spark.createDataFrame([(1, "kept line\nfirst"), (2, "kept line\nsecond"), (2, "alone here\nthird"), (2, "alone here\nthird")],
                                 "doc_id long, text string")
    assert sorted(r.text for r in lines.drop_repeated_lines(docs).collect()) == [
        "alone here\nthird", "alone here\nthird", "kept line\nfirst", "second"]


def test_filters_judge_texts_that_share_an_id_one_by_one(spark):
    rng = random.Random(13)
    a, b, c = (" ".join(rng.choices(WORDS, k=40)) for _ in range(3))
    docs = spark.createDataFrame([(1, a), (2, a), (2, b), (3, c), (3, c), (None, a)], "doc_id long, text string")
    kept = simhash.keep_one_of_each_group(docs).collect()
    assert sorted((r.doc_id or 0, r.text) for r in kept) == sorted([(0, a), (1, a), (2, b), (3, c)])
    leaked = spark.createDataFrame([(7, b)], "item_id long, text string")
    kept = decontaminate.drop_contaminated(docs, leaked).collect()
    assert sorted((r.doc_id or 0, r.text) for r in kept) == sorted([(0, a), (1, a), (2, a), (3, c), (3, c)])
    rule = SimpleNamespace(forward=lambda x, counts: (np.arange(len(counts)) * 0 + 0.1,))
    good = SimpleNamespace(forward=lambda x, counts: (np.arange(len(counts)) * 0 + 0.9,))
    labels = spark.createDataFrame([], "doc_id long, quality int")
    with mock.patch.object(quality, "train_quality_model", return_value=rule):
        assert [r.doc_id for r in quality.keep_good_documents(docs, labels).collect()] == [None]
    with mock.patch.object(quality, "train_quality_model", return_value=good):
        assert quality.keep_good_documents(docs, labels).count() == 6


def test_more_packs_for_more_words_give_the_same_lines(spark, monkeypatch):
    rng = random.Random(12)
    docs = []
    for doc in range(40):
        words = [f"w{doc % 10}x{i}" for i in range(30)]
        words[rng.randrange(30)] = f"w{doc}"
        docs.append((doc, " ".join(words)))
    table = spark.createDataFrame(docs, "doc_id long, text string")
    monkeypatch.setattr(lines, "PACK_BITS", 2)
    monkeypatch.setattr(lines, "PACK_WORDS", 10)
    assert {(r.id, r.line) for r in lines.repeated_lines(table).collect()} == _brute_lines(docs)


def test_word_edits_match_the_distance_table():
    a = "a b c d".split()
    assert all(lines.word_edits(a, b.split()) <= 1 for b in ("a b c d", "b c d", "a b c", "a x c d", "a b c d e", "z a b c d"))
    assert all(lines.word_edits(a, b.split()) > 1 for b in ("b c d a", "a c b d", "a b", "x b c y"))
    rng = random.Random(6)
    for _ in range(500):
        a, b = (rng.choices("abcd", k=rng.randrange(12)) for _ in range(2))
        assert lines.word_edits(a, b) == _edits(a, b)
        assert all(min(lines.word_edits(a, b, most), most + 1) == min(_edits(a, b), most + 1) for most in range(5))


def test_sketches_tell_lines_apart_that_repeat_each_word_or_are_long():
    def sketch(*texts):
        found = lines.split_lines(pa.array(texts))
        marks = lines.word_marks(found.hashes, found.sizes)
        long = [np.array(bits, np.int64) for bits in lines.long_sketches(*marks, found.sizes).to_pylist()]
        return lines.sketches(*marks, len(texts), 256), long

    def changed(a, b):
        return int(np.bitwise_count((a ^ b).view(np.uint64)).sum())

    # Word lists made up for the test.
    (a, b), short = sketch(*(" ".join(f"{name}{i}" for i in range(20) for _ in range(4)) for name in "ab"))
    assert changed(a, b) > 2 * lines.max_edits(80) and not len(short[0])
    words = [f"w{i % 300}" for i in range(700)]
    edited = [*words[:100], "new", *words[101:400], *words[401:], "more"]
    plain, (first, near, other) = sketch(" ".join(words), " ".join(edited), " ".join(f"v{i}" for i in range(700)))
    assert changed(first, other) > 2 * lines.max_edits(700)
    assert changed(first, near) <= 6 and changed(plain[0], plain[1]) <= 6


def test_short_lines_go_when_they_repeat(spark):
    docs = spark.createDataFrame([(1, "Contents\nfirst text"), (2, "contents\n\nsecond text")], "doc_id long, text string")
    assert {r.doc_id: r.text for r in lines.drop_repeated_lines(docs).collect()} == {
        1: "Contents\nfirst text", 2: "\nsecond text"}


def test_documents_lose_repeated_lines_only(spark):
    same = "this line is in both documents"
    docs = spark.createDataFrame([(1, f"{same}\nfirst text"), (2, f"short\n\n{same}\nsecond text"), (3, same), (4, None), (5, "")],
                                 "doc_id long, text string")
    assert {r.doc_id: r.text for r in lines.drop_repeated_lines(docs).collect()} == {
        1: f"{same}\nfirst text", 2: "short\n\nsecond text", 4: None, 5: ""}


def test_repeated_passages_keep_the_first_and_original_offsets(spark):
    rng = random.Random(5)
    passage = "\n\n".join(" ".join(rng.choices(WORDS, k=20)) for _ in range(3))
    texts = {1: f"Intro one.\n{passage}", 2: f"Än intro.\n{passage.upper()}\nEnd.", 3: "Intro one.\nother", 4: None, 5: ""}
    docs = spark.createDataFrame([(k, v, 0) for k, v in texts.items()], "doc_id long, text string, start int")
    found = passages.repeated_passages(docs, unit="line").collect()
    assert {r.id for r in found} == {2} and {r.kept_id for r in found} == {1}
    for r in found:
        assert texts[2][r.start:r.end].lower() == texts[1][r.kept_start:r.kept_end]
    assert sum(r.words for r in found) == 60
    left = passages.remaining_passages(docs, unit="line").filter("id = 2").orderBy("start").collect()
    assert [r.text for r in left] == ["Än intro.", "End."]
    whole = passages.repeated_passages(docs, unit="paragraph", min_words=20).filter(F.col("id") == 2)
    assert whole.count() == 1
    assert passages.repeated_passages(docs.limit(0)).count() == 0


def test_passages_inside_lines_are_found_and_other_text_stays(spark):
    draw = random.Random(9)
    words = lambda n: " ".join(f"{draw.choice('bdfgklmnprst')}{draw.choice('aeiou')}{draw.randrange(900)}" for _ in range(n))
    shared = [words(55) for _ in range(30)]
    rows = [(i, f"{words(draw.randrange(40, 90))} {shared[i % 30].replace(' ', draw.choice([' ', '  ', chr(10)]))} {words(60)}") for i in range(120)]
    rows += [(500 + i, words(150)) for i in range(50)] + [(900, None), (901, ""), (902, " \n"), (None, shared[0])]
    docs = spark.createDataFrame([(*row, "x") for row in rows], "doc_id long, text string, kept_id string")
    found = passages.repeated_passages(docs).collect()
    texts = dict(rows)
    covered = {}
    for row in found:
        unit, first = texts[row.id][row.start:row.end], texts[row.kept_id][row.kept_start:row.kept_end]
        assert unit.split() == first.split() and len(unit.split()) == row.words and (row.kept_id, row.kept_start) < (row.id, row.start)
        assert " ".join(unit.split()) in shared[row.id % 30]
        covered[row.id] = covered.get(row.id, 0) + row.words
    assert set(covered) == set(range(30, 120)) and min(covered.values()) >= 20
