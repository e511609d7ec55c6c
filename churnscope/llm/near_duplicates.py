"""Near duplicates: exact Jaccard join of word-shingle sets with a count-vector R-tree.

Sets link when they share at least ``percent`` of their union. The steps, all
exact:

1. Equal sets become one. A set can only link if other sets hold enough of its
   shingles, so one pass counts in how many sets each shingle occurs; most
   sets drop out here.
2. What remains is dealt into cells: linked sets share one of their rarest
   shingles, so a set joins the cells of the few rarest ones it needs. Cells
   with the same members are kept once.
3. Each member is compared with three sets of its cell: the largest, and those
   of the first and the last fingerprint. That joins most copies of a text
   without comparing them with each other.
4. In cells that still hold several components, sets are points in a
   count-vector R-tree; only pairs across components that its bound cannot rule
   out are compared. Large cells are cut into a grid of blocks.

Links are never listed in full, only enough of them to connect each component.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnscope.llm.batches import limit_text_batches, tidy
from churnscope.llm.components import compact, components
from churnscope.llm.count_tree import GROUPS, CountTree, group_counts, may_link
from churnscope.llm.shingles import mix, shingle_sets
from churnscope.session import cut_lineage
from churnscope.sources.tables import table_path

WORDS = 5
PERCENT = 75
#: Texts turned into shingles at a time.
BATCH = 2_000
#: Shingles counted in one task, about 60 bytes each.
COUNTED = 1_000_000
#: Bytes kept of a shingle's hash once its range is known: two sets of thousands of
#: shingles still meet by chance less than once in a billion comparisons.
HASH_BYTES = 6
#: Members of a cell compared in one task; larger cells are cut into blocks.
BLOCK = 4_000


def _fingerprint(tokens: np.ndarray) -> int:
    """Signed 64-bit hash of a whole set."""
    with np.errstate(over="ignore"):
        total = mix(tokens + np.uint64(0x9E3779B97F4A7C15)).sum(dtype=np.uint64) ^ np.uint64(len(tokens))
    return int(mix(np.array([total], dtype=np.uint64)).view(np.int64)[0])


def _array(values, kind=np.int64) -> pa.Array:
    return pa.array(np.asarray(values, dtype=kind))


def set_table(docs: DataFrame, key: str, text: str, words: int) -> DataFrame:
    """Per row: key, n_shingles and the fingerprint of its set (null without words)."""

    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [(len(s), _fingerprint(s) if len(s) else None) for s in shingle_sets(batch.column(1), words)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([n for n, _ in found], pa.int64()), pa.array([f for _, f in found], pa.int64())],
                names=["key", "n_shingles", "print"])

    kind = docs.schema[key].dataType.simpleString()
    return docs.select(F.col(key).alias("key"), F.col(text).alias("text")).mapInArrow(
        tidy(sets), f"key {kind}, n_shingles long, print long")


def _packed(tokens: np.ndarray) -> bytes:
    return tokens.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :HASH_BYTES].tobytes()


def _unpacked(data: bytes) -> np.ndarray:
    out = np.zeros((len(data) // HASH_BYTES, 8), dtype=np.uint8)
    out[:, :HASH_BYTES] = np.frombuffer(data, np.uint8).reshape(-1, HASH_BYTES)
    return out.reshape(-1).view("<u8")


def _dealt(target: np.ndarray, targets: int, place: np.ndarray, prints: np.ndarray, sizes: np.ndarray,
           tokens: np.ndarray, uses: np.ndarray | None = None) -> Iterator[pa.RecordBatch]:
    """Tokens packed into one row per target; runs tell how many in a row belong to a set."""
    order = np.argsort(target, kind="stable")
    target, tokens, place = target[order], tokens[order], place[order]
    uses = uses[order] if uses is not None else None
    cuts = np.searchsorted(target, np.arange(targets + 1))
    rows = []
    for r, a, b in zip(range(targets), cuts[:-1], cuts[1:]):
        if a < b:
            heads = np.flatnonzero(np.diff(place[a:b].astype(np.int64), prepend=-1))
            own = place[a:b][heads]
            runs = np.diff(heads, append=b - a).astype(np.uint32)
            rows.append((r, _packed(tokens[a:b]), prints[own].tobytes(), sizes[own].astype(np.uint32).tobytes(),
                         runs.tobytes(), uses[a:b].astype(np.uint32).tobytes() if uses is not None else b""))
    for i in range(0, len(rows), 64):
        yield pa.RecordBatch.from_arrays(
            [pa.array(c, t) for c, t in zip(zip(*rows[i:i + 64]), (pa.int32(), *[pa.binary()] * 5))],
            names=["target", "tokens", "prints", "sizes", "runs", "uses"])


_DEALT = "target int, tokens binary, prints binary, sizes binary, runs binary, uses binary"


def _gathered(batches: Iterator[pa.RecordBatch]) -> tuple[np.ndarray, ...]:
    """All rows of a task: distinct prints, their sizes, and per token its hash, its set and its uses."""
    parts: dict[str, list[bytes]] = {c: [] for c in ("tokens", "prints", "sizes", "runs", "uses")}
    for batch in batches:
        for name, held in parts.items():
            held += batch.column(name).to_pylist()
    read = lambda name, kind: np.frombuffer(b"".join(parts.pop(name)), kind)
    tokens = _unpacked(b"".join(parts.pop("tokens")))
    prints, which = np.unique(read("prints", np.int64), return_inverse=True)
    size = np.zeros(len(prints), np.int64)
    size[which] = read("sizes", np.uint32)
    return prints, size, tokens, np.repeat(which.astype(np.uint32), read("runs", np.uint32)), read("uses", np.uint32)


def linkable_sets(docs: DataFrame, text: str, words: int, percent: int, shingles: int) -> DataFrame:
    """Sets with enough shared shingles to link at all: print, size, tokens, cells and group counts.

    ``shingles`` is the number of shingles of all texts together. They travel
    packed, once to be counted by ranges of their hashes, and those that occur
    in several sets once more to their sets.
    """
    ranges = shingles // COUNTED + 1

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for first in range(0, whole.num_rows, BATCH):
                distinct = {_fingerprint(s): s for s in shingle_sets(whole.column(0)[first:first + BATCH], words) if len(s)}
                if distinct:
                    sizes = np.array([len(s) for s in distinct.values()])
                    tokens = np.concatenate(list(distinct.values()))
                    # The high bits, scaled to the number of ranges, deal hashes evenly.
                    target = ((tokens >> np.uint64(32)) * np.uint64(ranges)) >> np.uint64(32)
                    yield from _dealt(target.astype(np.int64), ranges, np.repeat(np.arange(len(sizes)), sizes),
                                      np.array(list(distinct), dtype=np.int64), sizes, tokens)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        prints, size, tokens, owner, _ = _gathered(batches)
        if not len(tokens):
            return
        order = np.lexsort((owner, tokens))
        tokens, owner = tokens[order], owner[order]
        # Equal sets met in several batches count once.
        new = np.ones(len(tokens), dtype=bool)
        new[1:] = (tokens[1:] != tokens[:-1]) | (owner[1:] != owner[:-1])
        tokens, owner = tokens[new], owner[new]
        times = np.diff(np.flatnonzero(np.concatenate(([True], tokens[1:] != tokens[:-1]))), append=len(tokens))
        uses = np.repeat(times, times)
        often = np.flatnonzero(uses > 1)
        often = often[np.argsort(owner[often], kind="stable")]
        home = (prints.view(np.uint64) >> np.uint64(32)) % np.uint64(ranges)
        yield from _dealt(home[owner[often]].astype(np.int64), ranges, owner[often], prints, size, tokens[often], uses[often])

    def finish(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        prints, size, tokens, owner, uses = _gathered(batches)
        order = np.argsort(owner, kind="stable")
        tokens, uses = tokens[order], uses[order]
        shared = np.bincount(owner, minlength=len(prints))
        ends = np.cumsum(shared)
        rows = []
        for i in np.flatnonzero(100 * shared >= percent * size):
            own, often = tokens[ends[i] - shared[i]:ends[i]], uses[ends[i] - shared[i]:ends[i]]
            # A linked set lacks at most the rest; one more of the rarest must be shared.
            needed = int(size[i] - -(-percent * size[i] // 100) + 1 - (size[i] - len(own)))
            rare = own[np.lexsort((own, often))[:needed]]
            rows.append((int(prints[i]), int(size[i]), np.sort(own).tobytes(), rare.view(np.int64).tolist(),
                         group_counts(own).tobytes()))
        kinds = (pa.int64(), pa.int64(), pa.binary(), pa.list_(pa.int64()), pa.binary())
        for i in range(0, len(rows), 1000):
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows[i:i + 1000]), kinds)],
                                             names=["print", "size", "tokens", "cells", "counts"])

    counted = docs.select(F.col(text).alias("text")).mapInArrow(tidy(deal), _DEALT).repartition(ranges, "target").mapInArrow(
        tidy(count), _DEALT)
    return counted.repartition(ranges, "target").mapInArrow(
        tidy(finish), "print long, size long, tokens binary, cells array<long>, counts binary")


def linked(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Those pairs (a, b) whose sets reach the similarity, by their whole sets."""

    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            for x, y, n in zip(*(batch.column(c).to_pylist() for c in ("x", "y", "sizes"))):
                x, y = np.frombuffer(x, np.uint64), np.frombuffer(y, np.uint64)
                both = np.sort(np.concatenate((x, y)), kind="stable")
                keep.append(bool(may_link(np.int64((both[1:] == both[:-1]).sum()), np.int64(n), percent)))
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    one = sets.select(F.col("print").alias("a"), F.col("tokens").alias("x"), F.col("size").alias("n"))
    two = sets.select(F.col("print").alias("b"), F.col("tokens").alias("y"), F.col("size").alias("m"))
    return pairs.join(one, "a").join(two, "b").select("a", "b", "x", "y", (F.col("n") + F.col("m")).alias("sizes")
                                                      ).mapInArrow(tidy(verify), "a long, b long")


def tree_pairs(members: DataFrame, percent: int) -> DataFrame:
    """Pairs across components that may link, each once.

    ``members`` has columns cell, members, print, size, counts, root and
    ``cells``, all cells of the set: a pair that shares several cells is
    compared in the first of them only.
    """
    blocks = F.ceil(F.col("members") / BLOCK).cast("int")
    own = F.pmod(F.xxhash64("print"), blocks).cast("int")
    placed = members.withColumn("own", own).withColumn("other", F.explode(F.sequence(F.lit(0), blocks - 1)))
    placed = placed.select("cell", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j"), "own",
                           "print", "size", "counts", "root", "cells")

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None
        for batch in batches:
            table = pa.Table.from_batches([batch])
            held = table if held is None else pa.concat_tables([held, table])
            where = _starts(held)
            # The last group may go on in the next batch.
            for a, b in zip(where[:-1], where[1:]):
                yield from _cross_pairs(held.slice(a, b - a), percent)
            held = held.slice(where[-1]).combine_chunks() if len(where) else None
        if held is not None and held.num_rows:
            yield from _cross_pairs(held, percent)

    spread = int(members.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    grouped = placed.repartition(spread, "cell", "i", "j").sortWithinPartitions("cell", "i", "j")
    return grouped.mapInArrow(tidy(search), "a long, b long")


def _starts(table: pa.Table) -> np.ndarray:
    """First row of each (cell, i, j)."""
    if not table.num_rows:
        return np.zeros(0, np.int64)
    change = np.zeros(table.num_rows, dtype=bool)
    change[0] = True
    for name in ("cell", "i", "j"):
        values = table.column(name).to_numpy()
        change[1:] |= values[1:] != values[:-1]
    return np.flatnonzero(change)


def _cross_pairs(group: pa.Table, percent: int) -> Iterator[pa.RecordBatch]:
    column = lambda name: group.column(name).to_numpy()
    prints, sizes, roots, own = column("print"), column("size"), column("root"), column("own")
    counts = np.frombuffer(b"".join(group.column("counts").to_pylist()), np.uint32).reshape(-1, GROUPS)
    same = column("i")[0] == column("j")[0]
    left, right = (np.flatnonzero(own == column(side)[0]) for side in ("i", "j"))
    if not len(left) or not len(right):
        return
    q, p = CountTree(counts[right], sizes[right]).search(counts[left], sizes[left], percent)
    q, p = left[q], right[p]
    across = (roots[q] != roots[p]) & ((prints[q] < prints[p]) | (not same))
    q, p = q[across], p[across]
    first = ~_met_before(group, q, p)
    a, b = prints[q[first]], prints[p[first]]
    yield pa.RecordBatch.from_arrays([_array(np.minimum(a, b)), _array(np.maximum(a, b))], names=["a", "b"])


def _met_before(group: pa.Table, q: np.ndarray, p: np.ndarray) -> np.ndarray:
    """Whether the members ``q`` and ``p`` also share a cell of a smaller number than the group's."""
    lists = group.column("cells").combine_chunks()
    cells = lists.flatten().to_numpy()
    owner = np.repeat(np.arange(group.num_rows), pc.list_value_length(lists).to_numpy())
    earlier = cells < group.column("cell")[0].as_py()
    known, which = np.unique(cells[earlier], return_inverse=True)
    # One bit per member and earlier cell.
    bits = np.zeros((group.num_rows, len(known) // 8 + 1), dtype=np.uint8)
    np.bitwise_or.at(bits, (owner[earlier], which >> 3), (1 << (which & 7)).astype(np.uint8))
    met = np.zeros(len(q), dtype=bool)
    step = max(1, 20_000_000 // bits.shape[1])
    for i in range(0, len(q), step):
        met[i:i + step] = (bits[q[i:i + step]] & bits[p[i:i + step]]).any(axis=1)
    return met


def near_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text", words: int = WORDS,
                    percent: int = PERCENT) -> DataFrame:
    """Key, n_shingles and component_id (smallest key reachable by links) of every row.

    Null and wordless texts have no shingles and are components of their own.
    Repeated rows are equal sets and so linked. An empty table gives an empty
    result.
    """
    limit_text_batches(docs.sparkSession)
    rows = cut_lineage(set_table(docs, key, text, words))
    shingles = rows.agg(F.sum("n_shingles")).first()[0] or 0
    sets = cut_lineage(linkable_sets(docs, text, words, percent, shingles))
    cells = sets.select(F.explode("cells").alias("cell"), "print", "size")
    # Cells with the same members have the same count and sum of member hashes.
    mark = F.sum(F.xxhash64("print").cast("decimal(38,0)"))
    kinds = cells.groupBy("cell").agg(F.count(F.lit(1)).alias("members"), mark.alias("_mark"),
                                      F.array_distinct(F.array(
                                          F.max_by("print", F.struct("size", "print")), F.max("print"), F.min("print"))
                                      ).alias("pivots"))
    kept = compact(kinds.where(F.col("members") > 1).groupBy("members", "_mark").agg(
        F.min("cell").alias("cell"), F.first("pivots").alias("pivots")).drop("_mark"))
    inside = compact(cells.join(kept, "cell").select("cell", "members", "pivots", "print"))
    near = inside.select("print", F.explode("pivots").alias("pivot")).where(F.col("print") != F.col("pivot")).select(
        F.least("print", "pivot").alias("a"), F.greatest("print", "pivot").alias("b")).distinct()
    first = compact(components(linked(near, sets, percent)))

    rooted = inside.join(first, F.col("print") == F.col("vertex"), "left").select(
        "cell", "members", "print", F.coalesce("root", "print").alias("root"))
    mixed = rooted.groupBy("cell").agg(F.min("root").alias("_a"), F.max("root").alias("_b")).where(
        F.col("_a") != F.col("_b")).select("cell")
    crowded = compact(rooted.join(mixed, "cell"))
    own = crowded.groupBy("print").agg(F.collect_list("cell").alias("cells"))
    members = crowded.join(own.join(sets.select("print", "size", "counts"), "print"), "print")
    found = linked(tree_pairs(members, percent), sets, percent)
    root = lambda name: first.select(F.col("vertex").alias(name), F.col("root").alias(f"{name}_root"))
    between = found.join(root("a"), "a", "left").join(root("b"), "b", "left").select(
        F.coalesce("a_root", "a").alias("a"), F.coalesce("b_root", "b").alias("b"))
    second = components(between)
    joined = first.alias("f").join(second.alias("s"), F.col("f.root") == F.col("s.vertex"), "left").select(
        F.col("f.vertex").alias("print"), F.coalesce("s.root", "f.root").alias("root"))
    alone = second.join(first, "vertex", "left_anti").select(F.col("vertex").alias("print"), "root")
    roots = joined.unionAll(alone)

    least = rows.where("print is not null").groupBy("print").agg(F.min("key").alias("_least"), F.count(F.lit(1)).alias("_n"))
    classes = least.join(roots, "print", "left").withColumn("root", F.coalesce("root", "print"))
    smallest = classes.groupBy("root").agg(F.min("_least").alias("component_id"), F.sum("_n").alias("_rows"))
    # Most sets are one row's alone; only the others need to be looked up.
    groups = classes.join(smallest.where(F.col("_rows") > 1), "root").select("print", "component_id")
    return rows.join(groups, "print", "left").select(
        F.col("key").alias(key), "n_shingles", F.coalesce("component_id", "key").alias("component_id"))


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's group of near duplicates."""
    return near_duplicates(spark.read.parquet(table_path(data_dir, "documents")))
