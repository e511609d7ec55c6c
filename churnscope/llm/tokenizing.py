"""Encode a corpus and store it as packed token files, in document order.

Documents are range-partitioned by id before they are encoded, so the costly
step runs once and each task writes one file holding a contiguous range. A task
may run twice (a lost executor, speculation): every attempt writes a file of
its own, and the manifest that Spark commits names the file that counts.
"""

from __future__ import annotations

import os
import re
import string
import uuid
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from churnscope.llm.batches import TEXTS, limit_text_batches, tidy
from churnscope.llm.packed_ids import NO_ID, PackedReader, PackedWriter, bit_width
from churnscope.session import work_dir
from churnscope.sources.tables import table_path

#: Id appended to each document.
END_ID = 2
VOCABULARY_FILE = "byte_bpe_50k.json"
#: Pieces of text that an encoder remembers, at about 200 bytes each.
REMEMBERED = 500_000
#: How byte-level vocabularies write a space.
BYTE_SPACE = "\u0120"
#: White space other than the space and the line break, and a test for any of it beside one of these.
OTHER_SPACES = [c for c in map(chr, range(0x3001)) if c.isspace() and c not in " \n"]
_MIXED_RUN = re.compile(r"[ \n][^\S \n]|[^\S \n][ \n]")


class Encoder:
    """Whole texts to ids with a ``tokenizers`` file, remembering the ids of words.

    A byte-level vocabulary never merges across a single space or line break
    between other characters, so texts are cut there and each distinct piece is
    encoded once. Texts where these stand beside other white space, texts with
    special tokens, and other kinds of vocabulary, are encoded as they are.
    Either way the ids are those of the whole text.
    """

    def __init__(self, path: str):
        from tokenizers import Tokenizer
        from tokenizers.pre_tokenizers import ByteLevel

        self._tokenizer = Tokenizer.from_file(path)
        self.vocabulary = self._tokenizer.get_vocab_size(with_added_tokens=True)
        self._special = {i: t.content for i, t in self._tokenizer.get_added_tokens_decoder().items()}
        split = self._tokenizer.pre_tokenizer
        self._by_piece = (isinstance(split, ByteLevel) and split.use_regex and not split.add_prefix_space
                          and self._tokenizer.normalizer is None and bool(self._special))
        pieces = self._tokenizer.get_vocab(with_added_tokens=True)
        #: Which ids stand for a space and what follows it.
        self._spaced = np.zeros(max(pieces.values(), default=0) + 1, dtype=bool)
        self._spaced[[i for piece, i in pieces.items() if piece[0] == BYTE_SPACE]] = True
        self._known: dict[str, bytes] = {}
        self._endings: dict[str, bytes] = {}
        self._again: set[str] = set()

    def _encode_whole(self, texts: list[str]) -> list[np.ndarray]:
        return [np.array(e.ids, dtype=np.uint32)
                for e in self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _cut(self, text: str) -> list[str] | None:
        """The text's pieces, or None if it must be encoded as a whole.

        Every piece but the first had a space before it or begins with a line
        break. A run of white space is split in front of its last character
        only, hence the exceptions: of all runs with a space or line break in
        them, just two line breaks between other characters may be cut.
        """
        if (not self._by_piece or text[-1:] in (" ", "\n") or any(run in text for run in ("  ", " \n", "\n ", "\n\n\n"))
                or any(s in text for s in self._special.values())
                or any(s in text for s in OTHER_SPACES) and _MIXED_RUN.search(text)):
            return None
        return text.replace("\n", " \n").split(" ")

    def _learn(self, pieces: set[str]) -> None:
        """Encode new pieces in one go.

        Letters and the punctuation behind them never merge, so a word is
        encoded once for all its endings. Words of letters stand behind their
        spaces, which tell where their ids begin; other pieces are parted by a
        special token.
        """
        stems = {p: p.rstrip(string.punctuation) for p in pieces}
        ended = {p: stem for p, stem in stems.items() if stem.isalpha()}
        words = [w for w in set(ended.values()) if w not in self._known]
        if words:
            ids = self._encode_whole([" " + " ".join(words)])[0]
            self._keep(words, ids, np.flatnonzero(self._spaced[ids]), 0)
        if others := [p for p in pieces if p not in ended]:
            (mark, between), *_ = self._special.items()
            ids = self._encode_whole(["".join(f"{between}{p}" if p[:1] == "\n" else f"{between} {p}" for p in others)])[0]
            self._keep(others, ids, np.flatnonzero(ids == mark), 1)
        endings = [e for e in {p[len(stem):] for p, stem in ended.items()} if e not in self._endings]
        self._endings.update(zip(endings, (ids.tobytes() for ids in self._encode_whole(endings))))
        known, signs = self._known, self._endings
        known.update({p: known[stem] + signs[p[len(stem):]] for p, stem in ended.items()})

    def _keep(self, pieces: list[str], ids: np.ndarray, starts: np.ndarray, skip: int) -> None:
        """Remember the ids of ``pieces``, which begin ``skip`` places behind ``starts``."""
        data, ends = ids.tobytes(), [*(4 * starts[1:]).tolist(), 4 * len(ids)]
        for piece, start, end in zip(pieces, (4 * (starts + skip)).tolist(), ends, strict=True):
            self._known[piece] = data[start:end]

    def _forget(self) -> None:
        """Make room, keeping the pieces that were met again: most new ones never are."""
        kept = self._again if len(self._again) < REMEMBERED // 2 else ()
        self._known, self._endings, self._again = {p: self._known[p] for p in kept}, {}, set()

    def encode(self, texts: list[str]) -> Iterator[np.ndarray]:
        """Ids of each text, in order."""
        for i in range(0, len(texts), TEXTS):
            part = texts[i:i + TEXTS]
            cut = [self._cut(t) for t in part]
            # The first piece has no space before it, so it is encoded by itself.
            whole = iter(self._encode_whole([t if c is None else c[0] for t, c in zip(part, cut)]))
            if len(self._known) > REMEMBERED:
                self._forget()
            pieces = set().union(*(c[1:] for c in cut if c))
            if new := pieces.difference(self._known):
                pieces -= new
                self._learn(new)
            self._again |= pieces
            for c in cut:
                head = next(whole)
                yield head if c is None else np.concatenate(
                    (head, np.frombuffer(b"".join(map(self._known.__getitem__, c[1:])), np.uint32)))


@lru_cache(maxsize=2)
def encoder(path: str) -> Encoder:
    """One encoder per worker process."""
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    return Encoder(path)


def _filesystem(uri: str) -> tuple[fs.FileSystem, str]:
    """File system and path of a folder that all executors share: a local mount, HDFS, an object store."""
    if uri.startswith("file:"):
        uri = "/" + uri[5:].lstrip("/")
    return fs.FileSystem.from_uri(uri)


def write_tokens(docs: DataFrame, vocabulary: str, out_dir: str, key: str = "doc_id", text: str = "text",
                 end_id: int = END_ID) -> DataFrame:
    """Encode ``docs`` into packed files under ``out_dir`` and return their manifest.

    Null texts count as empty, so every row gives at least the end id. Rows
    with equal keys stay together, by text; null keys come first. The manifest
    (path, first_id, documents, ids) is written beside the files; an empty
    table has an empty manifest.
    """
    spark = docs.sparkSession
    limit_text_batches(spark)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = encoder(vocabulary)
        store, root = _filesystem(out_dir)
        store.create_dir(root, recursive=True)
        path, writer, least = f"{root}/{uuid.uuid4().hex}.bits", None, None
        for batch in batches:
            if not batch.num_rows:
                continue
            keys, texts = batch.column(0).to_pylist(), batch.column(1).to_pylist()
            if writer is None:
                sink = store.open_output_stream(path)
                writer, least = PackedWriter(sink, bit_width(max(coder.vocabulary, end_id + 1))), keys[0]
                documents = 0
            end = np.array([end_id], dtype=np.uint32)
            for k, ids in zip(keys, coder.encode([t or "" for t in texts])):
                writer.add(k, np.concatenate((ids, end)))
            documents += len(keys)
        if writer is not None:
            writer.close()
            sink.close()
            yield pa.RecordBatch.from_pydict({"path": [path], "first_id": pa.array([least], pa.int64()),
                                              "documents": [documents], "ids": [writer.ids]})

    rows = docs.select(F.col(key).cast("long").alias("key"), F.col(text).alias("text"))
    ordered = rows.repartitionByRange("key").sortWithinPartitions("key", "text")
    manifest = f"{out_dir}/manifest"
    ordered.mapInArrow(tidy(write), "path string, first_id long, documents long, ids long").write.parquet(manifest)
    return spark.read.parquet(manifest)


def read_documents(manifest: DataFrame, out_dir: str, key: str = "doc_id") -> DataFrame:
    """Every document of the files: key, start, n_tokens and CRC-32 of its ids.

    ``start`` counts the ids of all documents before it, over all files. The
    checksum is that of the ids as little-endian unsigned 32-bit integers.
    """
    before = Window.orderBy(F.col("first_id").asc_nulls_first()).rowsBetween(Window.unboundedPreceding, -1)
    placed = manifest.select("path", F.coalesce(F.sum("ids").over(before), F.lit(0)).alias("base"))
    files = int(manifest.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, _ = _filesystem(out_dir)
        for batch in batches:
            for path, base in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                with store.open_input_file(path) as source:
                    reader = PackedReader(source)
                    sums = pa.array([zlib.crc32(ids.astype("<u4").tobytes()) for _, ids in reader.documents()], pa.int64())
                    keys = pa.array([None if k == NO_ID else k for k in reader.doc_ids.tolist()], pa.int64())
                    yield pa.RecordBatch.from_arrays(
                        [keys, pa.array(base + reader.starts[:-1]), pa.array(np.diff(reader.starts)), sums],
                        names=[key, "start", "n_tokens", "ids_crc32"])

    return placed.repartition(files, "path").mapInArrow(
        tidy(read), f"`{key}` long, start long, n_tokens long, ids_crc32 long")


def packed_corpus(docs: DataFrame, vocabulary: str | None = None) -> DataFrame:
    """Write ``docs`` as packed token files in the shared folder and list what they hold."""
    vocabulary = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY_FILE)
    out_dir = f"{work_dir(docs.sparkSession, 'tokens')}/{uuid.uuid4().hex}"
    return read_documents(write_tokens(docs, vocabulary, out_dir), out_dir)


def tokenized_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents encoded, stored and read back."""
    return packed_corpus(spark.read.parquet(table_path(data_dir, "documents")))
