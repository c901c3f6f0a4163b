"""Decontamination, quality, repetition, licences, packing. All texts are made up for the tests."""

import os
import random
from zlib import crc32

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from riskframe.llm import decontaminate, jobs, licenses, packing, quality, repetition

WORDS = [f"word{i}" for i in range(80)]


def _distance(pattern, text):
    """Least edit distance of the pattern to any part of the text."""
    row = [0] * (len(text) + 1)
    for i, p in enumerate(pattern, 1):
        last, row = row, [i]
        for j, t in enumerate(text, 1):
            row.append(min(last[j] + 1, row[-1] + 1, last[j - 1] + (p != t)))
    return min(row)


def test_bit_parallel_distance_matches_the_table():
    rng = random.Random(0)
    for _ in range(200):
        pattern = "".join(rng.choices("abc", k=rng.randrange(1, 90)))
        text = "".join(rng.choices("abc", k=rng.randrange(0, 120)))
        best = decontaminate.myers(pattern, text, len(pattern))
        assert best[0] == min(_distance(pattern, text), len(pattern))


def test_edited_benchmark_items_are_found(spark):
    rng = random.Random(2)
    item = " ".join(rng.choices(WORDS, k=30))
    edited = item.replace(item[50:53], "", 1)[:-2] + "zz"
    filler = " ".join(rng.choices(["other", "text"], k=200))
    docs = spark.createDataFrame([
        (1, f"{filler} {item.upper()} {filler}"), (2, f"{filler}\n{edited} {filler}"), (3, filler), (4, None), (5, ""),
        (6, item[:len(item) // 2])], "doc_id long, text string")
    bench = spark.createDataFrame([(0, item), (1, None), (2, "the"), (3, "")], "item_id long, text string")
    found = decontaminate.benchmark_matches(docs, bench).collect()
    assert {(r.id, r.item) for r in found} == {(1, 0), (2, 0)}
    by = {r.id: r for r in found}
    assert by[1].distance == 0 and 0 < by[2].distance <= len(item) // 20
    plain = decontaminate.plain(f"{filler}\n{edited} {filler}")
    assert _distance(item, plain[by[2].start:by[2].end]) == by[2].distance
    assert sorted(r.doc_id for r in decontaminate.drop_contaminated(docs, bench).collect()) == [3, 4, 5, 6]
    assert decontaminate.benchmark_matches(docs, bench.limit(0)).count() == 0
    assert decontaminate.benchmark_matches(docs.limit(0), bench).count() == 0


def test_gradients_match_differences():
    rng = np.random.default_rng(0)
    model = quality.AttentionModel.start(1, hidden=5, gate=4)
    model.weights = {k: v.astype(np.float64) for k, v in model.weights.items()}
    counts, y = np.array([1, 3, 2]), np.array([1.0, 0.0, 1.0])
    x = rng.random((6, quality.INPUTS))
    loss = lambda: -np.mean(y * np.log(p := model.forward(x, counts)[0]) + (1 - y) * np.log(1 - p))
    for name, gradient in model.gradients(x, counts, y).items():
        weight, at = model.weights[name], tuple(n // 2 for n in model.weights[name].shape)
        before = weight[at]
        weight[at] = before + 1e-5
        up = loss()
        weight[at] = before - 1e-5
        down = loss()
        weight[at] = before
        assert gradient[at] == pytest.approx((up - down) / 2e-5, rel=1e-3, abs=1e-6)


def test_quality_is_learnt_from_other_documents(spark, data_root):
    root = f"{data_root}/sf0.1"
    labels = spark.read.parquet(f"{root}/labels.parquet").select("doc_id", "quality")
    scored = jobs.document_quality(spark, root)
    assert scored.count() == spark.read.parquet(f"{root}/documents.parquet").count()
    held = scored.filter("held_out").join(labels, "doc_id").toPandas()
    good, bad = held[held.quality == 1].score, held[held.quality == 0].score
    assert np.mean([(good > b).mean() for b in bad]) > 0.95
    assert (held.predicted == held.quality).mean() > 0.95


def test_quality_of_odd_rows(spark):
    docs = spark.createDataFrame([(1, None), (2, ""), (2, "some text"), (None, "x")], "doc_id long, text string")
    none = spark.createDataFrame([], "doc_id long, quality int")
    assert quality.train_quality_model(docs, none) is None
    assert {r.score for r in quality.quality_scores(docs, None).collect()} == {0.5}
    scores = quality.quality_scores(docs, quality.AttentionModel.start(1)).collect()
    assert len(scores) == 4 and all(0 <= r.score <= 1 for r in scores)


def _repeats(words):
    """Per start, the longest run that also starts elsewhere."""
    out = []
    for i in range(len(words)):
        most = 0
        for j in range(len(words)):
            n = 0
            while i != j and max(i, j) + n < len(words) and words[i + n] == words[j + n]:
                n += 1
            most = max(most, n)
        out.append(most)
    return out


def test_common_prefixes_match_brute_force():
    rng = random.Random(4)
    texts = [rng.choices("abcd", k=rng.randrange(1, 40)) for _ in range(40)] + [["a"] * 30]
    words = np.array([ord(w) for t in texts for w in t])
    doc = np.repeat(np.arange(len(texts)), [len(t) for t in texts])
    assert repetition.common_prefixes(words, doc).tolist() == [n for t in texts for n in _repeats(t)]


def test_repetition_counts_and_verdicts(spark):
    rng = random.Random(6)
    clean = " ".join(f"{w}{i}" for i, w in enumerate(rng.choices(WORDS, k=100)))
    half = " ".join(clean.split()[:30])
    rows = [(1, clean), (2, "same words " * 60), (3, f"{clean}\n{half}"), (4, None), (5, " \n"), (6, "a b\na b\n\n\n# é|"),
            (6, "a b\na b\n\n\n# é|")]
    scores = repetition.repetition_rules(repetition.repetition_scores(
        spark.createDataFrame([(*r, 0) for r in rows], "doc_id long, text string, kept int"))).collect()
    assert len(scores) == len(rows)
    by = {r.id: r for r in scores}
    assert [by[i].kept for i in range(1, 7)] == [True, False, False, False, False, False]
    assert [by[i].base_failed for i in range(1, 7)] == [False, True, False, True, True, True]
    assert by[3].covered_words == 60 and by[3].longest_repeat == 30
    assert (by[6].n_words, by[6].word_chars, by[6].n_symbols, by[6].n_dup_lines, by[6].n_repeat_words) == (6, 7, 2, 1, 0)
    assert by[4].n_words == by[5].n_words == 0


def test_license_notices_in_long_texts(spark):
    rng = random.Random(8)
    filler = lambda n: " ".join(rng.choices(WORDS, k=n))
    rows = [(i, f"{filler(i * 37)} {notice} {filler(50)}") for i, notice in enumerate(licenses.NOTICES.values())]
    broken = "This work is under some licensed GNU Public General License"
    docs = spark.createDataFrame([*rows, (50, filler(500)), (51, None), (52, "MIT"), (53, broken)], "doc_id long, text string")
    found = licenses.license_matches(docs).collect()
    assert {(r.id, r.license) for r in found if r.containment == 1} >= set(enumerate(licenses.NOTICES))
    assert all(r.id < 50 for r in found)
    assert all(r.word == r.id * 37 for r in found if r.containment == 1 and list(licenses.NOTICES)[r.id] == r.license)
    assert licenses.license_matches(docs.limit(0)).count() == 0
    with pytest.raises(ValueError):
        licenses.license_matches(docs, {"short": "too few words"})


def test_best_fit_fills_sequences():
    rng = random.Random(9)
    for capacity in (10, 64):
        counts = {n: rng.randrange(1, 50) for n in rng.sample(range(1, capacity + 1), 8)}
        used, ranks = {}, {n: set() for n in counts}
        for length, rank, n, sequence, offset in packing.best_fit(counts, capacity):
            for i in range(n):
                ranks[length].add(rank + i)
                used.setdefault(sequence + i, []).append((offset, length))
        assert all(ranks[n] == set(range(counts[n])) for n in counts)
        for parts in used.values():
            end = 0
            for offset, length in sorted(parts):
                assert offset == end
                end += length
            assert end <= capacity
        total = sum(n * c for n, c in counts.items())
        assert len(used) <= 1.25 * -(-total // capacity) + 1


def test_packing_restores_every_document(spark):
    rng = random.Random(10)
    texts = [(i, " ".join(rng.choices(WORDS, k=rng.choice([1, 30, 900])))) for i in range(30)]
    texts += [(90, None), (91, ""), (92, "a<|endoftext|>b  \n\t Ünï 12"), (93, " " * 5000), (94, "y" * 30000), (0, "again")]
    docs = spark.createDataFrame([(*t, 1) for t in texts], "doc_id long, text string, offset int").repartition(5)
    packed = packing.pack_documents(docs, capacity=256)
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    rows = packed.collect()
    made, expected = {}, {}
    for r in sorted(rows, key=lambda r: (r.id, r.piece)):
        assert len(r.ids) == r.length and (r.piece == 0 or r.length == 256)
        made.setdefault(r.id, []).extend(r.ids)
    for i, text in texts[:-1]:
        expected[i] = tokenizer.encode(text or "", add_special_tokens=False).ids + [2]
    assert {i: ids for i, ids in made.items() if i} == {i: ids for i, ids in expected.items() if i}
    places = {}
    for r in rows:
        places.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for parts in places.values():
        ends = np.cumsum([n for _, n in sorted(parts)])
        assert [o for o, _ in sorted(parts)] == [0, *ends[:-1]] and ends[-1] <= 256
    sums = {(r.id, r.start): r.ids_crc32 for r in packing.with_id_checksums(packed).collect()}
    assert all(sums[r.id, r.start] == crc32(np.array(r.ids, "<u4").tobytes()) for r in rows if r.id)
    assert packing.pack_documents(docs.limit(0)).count() == 0


def test_fingerprint_text_form(spark, small):
    assert jobs.near_copies(spark, small).filter(~F.col("fingerprint").rlike("^[0-9a-f]{16}$")).count() == 0
