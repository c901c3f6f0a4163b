"""Best dictionary entry for each name by Ratcliff/Obershelp similarity.

The dictionary side is checked to be small (a data dictionary has one
entry per documented column) and shipped to the tasks with the batch
function; names are spread over partitions and matched in Arrow batches.
"""

from __future__ import annotations

from difflib import SequenceMatcher

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def similarity(a: str, b: str) -> float:
    """2M / (len a + len b), M the characters matched by recursive longest common substrings."""
    return SequenceMatcher(None, a, b, autojunk=False).ratio()


def best_match(names: DataFrame, name_col: str, dictionary: DataFrame, entry_col: str,
               cutoff: float = 0.6, limit: int = 100000, overrides: dict | None = None,
               fallback: str | None = None) -> DataFrame:
    """(name, match, ratio): the entry of highest ratio (the greater string on ties); match is
    ``fallback`` (null by default) below ``cutoff``. ``ratio`` is the best ratio found.
    ``overrides`` maps a name straight to its entry (ratio 1.0)."""
    overrides = dict(overrides or {})
    entries = dictionary.select(F.col(entry_col).alias("e")).where(F.col("e").isNotNull()).distinct()
    n = entries.count()
    if n > limit:
        raise ValueError(f"dictionary holds {n} entries, above the broadcast limit {limit}")
    words = sorted(r["e"] for r in entries.collect())

    def run(batches):
        for pdf in batches:
            out_m, out_r = [], []
            for x in pdf["name"]:
                if x in overrides:
                    out_m.append(overrides[x])
                    out_r.append(1.0)
                    continue
                best, best_r = None, -1.0
                for y in words:
                    # ratio <= 2 min(len) / (len x + len y): skip entries that cannot beat the best
                    bound = 2.0 * min(len(x), len(y)) / (len(x) + len(y)) if (x or y) else 1.0
                    if bound < best_r:
                        continue
                    r = similarity(x, y)
                    if r > best_r or (r == best_r and best is not None and y > best):
                        best, best_r = y, r
                out_m.append(best if best is not None and best_r >= cutoff else fallback)
                out_r.append(best_r if best is not None else None)
            yield pd.DataFrame({"name": pdf["name"], "match": out_m, "ratio": out_r})

    return (names.select(F.col(name_col).alias("name")).where(F.col("name").isNotNull()).distinct()
                 .mapInPandas(run, "name string, match string, ratio double"))
