"""Text quality by weak supervision: rules vote, their accuracies are learned.

Each rule votes good, bad or abstains. Without any labels,
expectation-maximisation estimates how often each rule is right and how common
each kind of bad text is. A document's posterior probability of being good
decides, so one odd measure no longer rejects a
document that all other rules like.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from churnscope.llm.batches import limit_text_batches
from churnscope.session import cut_lineage
from churnscope.sources.tables import table_path

_SYMBOLS = "#*$%&|<>"
#: Words of signs alone, or ending in several signs.
_PADDED = re.compile(r"(?:(?<!\S)[^\w\s]|[^\w\s]{2,})(?!\S)")
MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_upper_words", "n_padded_words",
            "n_distinct_words")
_SCHEMA = ", ".join(f"{m} long" for m in MEASURES)


def measure(text: str | None) -> tuple[int, ...]:
    """Counts that the rules look at; all 0 for null or wordless text."""
    text = text or ""
    # Bytes split at ASCII white space only.
    words = text.encode("utf-8", "replace").split()
    blanks = sum(map(text.count, " \t\n\r\x0b\x0c"))
    lines = [line for line in text.split("\n") if line.strip(" \t\r\x0b\x0c")]
    trios = list(zip(words, words[1:], words[2:]))
    repeated = 0
    if len(set(trios)) < len(trios):
        seen, again = set(), set()
        for t in trios:
            (again if t in seen else seen).add(t)
        end = 0  # words before it are counted
        for i, t in enumerate(trios):
            if t in again:
                repeated += i + 3 - max(i, end)
                end = i + 3
    return (len(words), len(text) - blanks, sum(map(text.count, _SYMBOLS)), len(lines) - len(set(lines)), repeated,
            sum(map(bytes.isupper, words)), len(_PADDED.findall(text)), len(set(words)))


def measures(text: Column) -> Column:
    @F.pandas_udf(_SCHEMA)
    def measured(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            yield pd.DataFrame([measure(t) for t in texts], columns=list(MEASURES))

    return measured(text)


def _share(part: str) -> Column:
    return F.col(part) / F.greatest("n_words", F.lit(1))


def _vote(good: Column, bad: Column) -> Column:
    return F.when(bad, 0).when(good, 1).otherwise(2)


#: Rules over the measures: 1 good, 0 bad, 2 abstain.
RULES = {
    "symbols": lambda: _vote(_share("n_symbols") < 0.02, _share("n_symbols") > 0.1),
    "repeats": lambda: _vote(_share("n_repeat_words") < 0.1, _share("n_repeat_words") > 0.3),
    "lines": lambda: _vote((F.col("n_dup_lines") == 0) & (F.col("n_words") >= 100), F.col("n_dup_lines") >= 3),
    "capitals": lambda: _vote(_share("n_upper_words") < 0.1, _share("n_upper_words") > 0.3),
    "padding": lambda: _vote(_share("n_padded_words") < 0.03, _share("n_padded_words") > 0.15),
    "word_length": lambda: _vote(_share("word_chars").between(3, 9), ~_share("word_chars").between(2, 14)),
    "variety": lambda: _vote(_share("n_distinct_words") > 0.3, _share("n_distinct_words") < 0.15),
}


def learn_votes(patterns: pd.DataFrame, rules: int, rounds: int = 500) -> np.ndarray:
    """Posterior probability of good text for each combination of votes.

    ``patterns`` holds the combinations (strings of digits) and their ``count``:
    at most 3 to the power of the number of rules. Bad text comes in kinds, one
    per rule: text that this rule is right to reject. How the other rules vote
    on each kind, how all vote on good text (so how often each is wrong), and
    how common the kinds are, is estimated by expectation-maximisation. A few
    imagined votes keep every estimate finite.
    """
    votes = np.array([[int(c) for c in p] for p in patterns["pattern"]], dtype=int).reshape(-1, rules)
    count = patterns["count"].to_numpy(float)
    own = np.arange(rules)
    # By class (good text, then the kinds), rule and vote (bad, good, abstain).
    table = np.tile([0.3, 0.5, 0.2], (rules + 1, rules, 1))
    table[0] = [0.02, 0.78, 0.2]
    table[own + 1, own] = [0.97, 0.01, 0.02]
    share = np.array([0.8, *[0.2 / rules] * rules])
    imagined, fixed = 10 * table, table[own + 1, own].copy()
    for _ in range(rounds):
        log = np.log(share) + sum(np.log(table[:, r, votes[:, r]]).T for r in range(rules))
        belief = np.exp(log - log.max(axis=1, keepdims=True))
        belief /= belief.sum(axis=1, keepdims=True)
        weight = belief * count[:, None]
        seen = np.stack([np.stack([np.bincount(votes[:, r], w, 3) for r in range(rules)]) for w in weight.T])
        new = seen + imagined
        new /= new.sum(axis=2, keepdims=True)
        new[own + 1, own] = fixed
        share = (weight.sum(axis=0) + 1) / (count.sum() + rules + 1)
        moved = np.abs(new - table).max()
        table = new
        if moved < 1e-9:
            break
    return belief[:, 0]


def judge_quality(docs: DataFrame, key: str = "doc_id", text: str = "text", min_posterior: float = 0.5) -> DataFrame:
    """Key, measures, posterior and verdict ``likely_good`` of every row.

    Votes are counted over all rows; only the counts per vote pattern reach the
    driver. Null and empty texts are measured as empty; an empty table gives an
    empty result.
    """
    limit_text_batches(docs.sparkSession)
    rows = docs.select(F.col(key).alias(key), measures(F.col(text)).alias("_m")).select(key, "_m.*")
    rows = cut_lineage(rows.withColumn("pattern", F.concat(*[r().cast("string") for r in RULES.values()])))
    patterns = rows.groupBy("pattern").count().toPandas()
    patterns["posterior"] = learn_votes(patterns, len(RULES))
    learned = docs.sparkSession.createDataFrame(patterns[["pattern", "posterior"]], "pattern string, posterior double")
    return (rows.join(F.broadcast(learned), "pattern")
            .withColumn("likely_good", F.col("posterior") >= min_posterior))


#: Texts of fewer words, or mostly of repeated word triples (percent), fail whatever the votes say.
MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50


def judged_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's measures and whether quality rules keep it."""
    docs = spark.read.parquet(table_path(data_dir, "documents"))
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words"))
    return judge_quality(docs).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        failed.alias("base_failed"), (~failed & F.col("likely_good")).alias("kept"), "posterior")
