"""Detect passages that repeat with a period, such as a sentence or a menu printed over and over.

Each task turns whole texts into word numbers and searches them by internal
pattern matching (see ``repeats``). Texts are independent of each other, so
nothing is shuffled. A text of n words takes O(n log n) memory and about
O(n log^2 n) time, whatever it repeats.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from churnscope.llm.batches import limit_text_batches
from churnscope.llm.repeats import periodic_runs

#: Words in the shortest run.
SHORTEST = 12
#: Words searched at a time; a longer text is searched by itself.
WORDS = 250_000


def _searched(texts: list[list[bytes]], shortest: int) -> Iterator[tuple[list[tuple[int, int, int]], bytes]]:
    """Per text, its runs (start, length, period) and the text with each run cut to its first period."""
    numbers: dict[bytes, int] = {}
    values = np.array([numbers.setdefault(w, len(numbers)) for words in texts for w in words], dtype=np.int64)
    sizes = np.array([len(words) for words in texts], dtype=np.int64)
    before = np.cumsum(sizes) - sizes
    runs = periodic_runs(values, np.repeat(np.arange(len(texts)), sizes), shortest)
    bounds = np.searchsorted(runs[:, 0], np.append(before, len(values)))
    for words, base, a, b in zip(texts, before.tolist(), bounds[:-1].tolist(), bounds[1:].tolist()):
        if a < b:
            start, end, period = (runs[a:b] - (base, base, 0)).T
            cover = np.zeros(len(words) + 1, dtype=np.int64)
            np.add.at(cover, start + period, 1)
            np.add.at(cover, end, -1)
            kept = np.flatnonzero(np.cumsum(cover)[:-1] == 0)
            words = [words[i] for i in kept.tolist()]
            found = list(zip(start.tolist(), (end - start).tolist(), period.tolist()))
            yield sorted(found, key=lambda run: (run[0], run[2])), b" ".join(words)
        else:
            yield [], b" ".join(words)


def repeated_passages(docs: DataFrame, key: str = "doc_id", text: str = "text", shortest: int = SHORTEST) -> DataFrame:
    """Per row: ``key``, ``runs`` and ``collapsed``.

    Words are parted by ASCII white space and numbered from 0. A run is a
    maximal stretch of at least ``shortest`` words that holds its smallest
    period at least twice; ``runs`` lists start, length and period by start and
    period. ``collapsed`` holds the words, joined by single spaces, without
    those that any run contains after its first period. Null and wordless texts
    have no runs and collapse to an empty text. Rows are judged one by one, so
    repeated and null keys are kept, and other columns do not matter.
    """
    limit_text_batches(docs.sparkSession)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            results, waiting, held = [], [], 0
            for value in batch.column(1):
                words = (value.as_py() or "").encode().split()
                waiting.append(words)
                held += len(words)
                if held >= WORDS:
                    results += _searched(waiting, shortest)
                    waiting, held = [], 0
            results += _searched(waiting, shortest)
            flat = [run for runs, _ in results for run in runs]
            parts = zip(*flat) if flat else ([], [], [])
            runs = pa.StructArray.from_arrays([pa.array(p, pa.int64()) for p in parts], ["start", "length", "period"])
            offsets = pa.array(np.cumsum([0, *(len(r) for r, _ in results)]), pa.int32())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.ListArray.from_arrays(offsets, runs),
                 pa.array([t for _, t in results], pa.binary()).cast(pa.string())], names=[key, "runs", "collapsed"])

    rows = docs.select(F.col(key), F.col(text).cast("string"))
    kind = docs.schema[key].dataType.simpleString()
    return rows.mapInArrow(search, f"`{key}` {kind}, runs array<struct<start: long, length: long, period: long>>, "
                                   "collapsed string")


def run_report(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Per row: the number of runs, the longest one (the first of equals) and digests of runs and collapsed text."""
    found = repeated_passages(docs, key, text)
    longest = F.array_max(F.transform("runs", lambda r: F.struct(r["length"], -r["start"], -r["period"])))
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    rows = found.select(key, "runs", "collapsed", longest.alias("longest"))
    length, start, period = (F.col(f"longest.{c}") for c in ("length", "col2", "col3"))
    return rows.select(
        key, F.size("runs").cast("long").alias("n_runs"), (-start).alias("start"), length.alias("length"),
        (-period).alias("period"), F.floor(1000 * length / -period).alias("exponent_milli"),
        _digest(F.array_join(lines, "")).alias("runs_sha256"), _digest(F.col("collapsed")).alias("collapsed_sha256"))


def _digest(text: Column) -> Column:
    return F.sha2(text, 256)
