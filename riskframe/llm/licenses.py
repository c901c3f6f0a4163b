"""Licence notices inside documents, by MinHash over text windows.

Texts are cut into overlapping windows as long as a template. A window and a
template that share the least hash of some band are compared exactly: the share
of the template's five-word shingles that the window holds decides. The number
of bands follows from the wanted chance of retrieving a true match.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskframe.session import checkpointed

WIDTH = 5

#: Usual short notices, by SPDX name.
NOTICES = {
    "Apache-2.0": "Licensed under the Apache License, Version 2.0",
    "BSD-3-Clause": "Redistribution and use in source and binary forms, with or without modification, are permitted "
                    "provided that the following conditions are met",
    "CC-BY-4.0": "This work is licensed under a Creative Commons Attribution 4.0 International License",
    "CC-BY-NC-4.0": "Licensed under CC BY-NC 4.0",
    "CC-BY-SA-4.0": "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License",
    "GPL-3.0": "This work is licensed under the GNU General Public License, version 3",
    "MIT": "Released under the MIT License",
    "MIT (full)": "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
                  "associated documentation files",
    "MPL-2.0": "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0",
}


def _with(df: DataFrame, name: str, value: Column) -> DataFrame:
    """Add a column that is computed once per row, however often and wherever later expressions use it."""
    return df.select("*", F.explode(F.array(value)).alias(name))


def _with_shingles(df: DataFrame, text: Column, name: str) -> DataFrame:
    """Add the hashes of all runs of five words (letters and digits, in lower case); null for shorter texts."""
    words = _with(df, "__words", F.array_remove(F.split(F.lower(text), r"[^\p{L}\p{N}]+"), ""))
    runs = F.transform(F.sequence(F.lit(1), F.size("__words") - (WIDTH - 1)),
                       lambda i: F.xxhash64(F.slice("__words", i, WIDTH)))
    return _with(words, name, F.when(F.size("__words") >= WIDTH, runs)).drop("__words")


def _step(size: int) -> int:
    return max(1, size // 4)


def _sketch(window: Column, seeds: list[int]) -> Column:
    """The least hash of the window under each seed's order of the hashes."""
    def least(seed: int) -> Column:
        return F.array_min(F.transform(window, lambda h: h.bitwiseXOR(F.lit(seed))))
    return F.array(*map(least, seeds))


def license_matches(docs: DataFrame, templates: dict[str, str] | None = None, id_col: str = "doc_id",
                    text_col: str = "text", min_containment: float = 0.8, recall: float = 0.999) -> DataFrame:
    """Return (id, license, containment, word) per document and template found; word is where it starts, from 0.

    Whole texts are searched. ``recall`` is the least chance that the bands
    retrieve a window which just reaches ``min_containment``. Templates under
    five words are rejected. Null texts and texts under five words match
    nothing; rows that repeat an id count as one document.
    """
    spark = docs.sparkSession
    notices = spark.createDataFrame(list((templates or NOTICES).items()), "license string, notice string")
    known = _with_shingles(notices, F.col("notice"), "runs").select(
        "license", F.array_distinct("runs").alias("shingles")).collect()
    if short := [r["license"] for r in known if not r["shingles"]]:
        raise ValueError(f"templates need {WIDTH} words or more: {short}")

    overlap = min(min_containment * n / (n + _step(n) - 1 + (1 - min_containment) * n)
                  for n in (len(r["shingles"]) for r in known))
    bands = math.ceil(math.log(1 - recall) / math.log(1 - overlap)) if overlap < 1 else 1
    seeds = [r[0] for r in spark.range(bands).select(F.xxhash64("id")).collect()]
    signed = [(r["license"], r["shingles"], len(r["shingles"]), band, min(h ^ seed for h in r["shingles"]))
              for r in known for band, seed in enumerate(seeds)]
    anchors = sorted({least ^ seeds[band] for *_, band, least in signed})
    bank = spark.createDataFrame(signed, "license string, shingles array<long>, size int, band int, least long")

    # A window meets a template in a band only if it holds the shingle that is least there.
    wanted = F.array(*map(F.lit, anchors))
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    hashed = checkpointed(_with_shingles(texts, F.col("text"), "hashes").select("id", "hashes").filter(
        F.arrays_overlap("hashes", wanted)))
    shapes = F.array(*(F.struct(F.lit(n).alias("size"), F.lit(_step(n)).alias("step"))
                       for n in sorted({len(r["shingles"]) for r in known})))
    shaped = hashed.select("id", "hashes", F.explode(shapes).alias("shape")).select("id", "hashes", "shape.*")
    starts = F.filter(F.sequence(F.lit(1), F.size("hashes"), F.col("step")), lambda at: F.arrays_overlap(
        F.slice("hashes", at, F.col("size") + F.col("step") - 1), wanted))
    places = shaped.select("id", "size", "hashes", "step", F.explode(starts).alias("at"))
    windows = _with(places, "window", F.expr("slice(hashes, at, size + step - 1)")).drop("hashes", "step")
    sketches = windows.select("id", "size", "at", "window", F.posexplode(_sketch(F.col("window"), seeds)).alias(
        "band", "least"))
    met = sketches.join(F.broadcast(bank), ["size", "band", "least"])
    held = F.size(F.array_intersect("shingles", "window")) / F.col("size")
    first = F.expr("array_min(transform(array_intersect(window, shingles), h -> array_position(window, h)))")
    verified = met.select("id", "license", held.alias("containment"), (F.col("at") + first - 2).alias("word")).filter(
        F.col("containment") >= min_containment)
    return verified.groupBy("id", "license").agg(F.max("containment").alias("containment"), F.min("word").alias("word"))
