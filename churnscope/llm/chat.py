"""Format conversations for training: control marks, loss spans and placeholders for attachments.

A turn consists of typed parts. ``PART_VISITORS`` names how each kind is
flattened: text is escaped, so that it never holds a control mark; an image,
a recording or a document becomes a placeholder, and its reference and token
count are listed in the order of the placeholders. Everything is built from
Spark expressions on single turns, so a conversation of any length is formatted
by many tasks; its text is the turns' texts one after another.
"""

from __future__ import annotations

import hashlib
import uuid
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from churnscope.llm.batches import limit_text_batches
from churnscope.session import work_dir

#: Marks around a turn of each role. Other roles are named in the mark of ``OTHER``.
ROLE_MARKS = {"system": ("[SYS]", "[/SYS]"), "user": ("<s>[INST]", "[/INST]"), "assistant": ("[OUT]", "</s>")}
OTHER = ("[ROLE]", "[AS]", "[/ROLE]")
#: Placeholders of attachments.
PLACEHOLDERS = {"image": "[IMG]", "audio": "[AUDIO]", "document": "[DOC]"}
#: What an attachment costs: an image's patches of 14 x 14 pixels, a recording's tokens a second, a document's a page.
PATCH_PIXELS, SECOND_TOKENS, PAGE_TOKENS = 14, 25, 1_024

PART = "struct<kind: string, text: string, uri: string, width: int, height: int, seconds: double, pages: int>"
_NAMES = "s|/s|SYS|/SYS|INST|/INST|OUT|ROLE|AS|/ROLE|IMG|AUDIO|DOC"
#: A control mark, or one that has been escaped: backslashes behind its bracket.
_MARK = rf"([<\[])(\\*(?:{_NAMES})[>\]])"
_ESCAPED = rf"([<\[])\\(\\*(?:{_NAMES})[>\]])"


def escape(text: Column) -> Column:
    """``text`` with one more backslash in everything that looks like a control mark."""
    return F.regexp_replace(text, _MARK, r"$1\\$2")


def unescape(text: Column) -> Column:
    """The text that ``escape`` was given."""
    return F.regexp_replace(text, _ESCAPED, "$1$2")


def _patches(side: Column) -> Column:
    return F.ceil(F.coalesce(side, F.lit(0)) / PATCH_PIXELS)


#: Per kind of part: its text, and the tokens that its placeholder stands for (null: no attachment).
PART_VISITORS: dict[str, Callable[[Column], tuple[Column, Column]]] = {
    "text": lambda p: (escape(F.coalesce(p["text"], F.lit(""))), F.lit(None).cast("long")),
    "image": lambda p: (F.lit(PLACEHOLDERS["image"]), _patches(p["width"]) * _patches(p["height"])),
    "audio": lambda p: (F.lit(PLACEHOLDERS["audio"]), F.ceil(F.coalesce(p["seconds"], F.lit(0.0)) * SECOND_TOKENS)),
    "document": lambda p: (F.lit(PLACEHOLDERS["document"]), (F.coalesce(p["pages"], F.lit(0)) * PAGE_TOKENS).cast("long")),
}


def _visit(part: Column) -> Column:
    """Text, kind, reference and tokens of any part; an unknown kind stops the job rather than losing content."""
    flat = None
    for kind, visitor in PART_VISITORS.items():
        text, tokens = visitor(part)
        found = F.struct(text.alias("text"), part["kind"].alias("kind"), part["uri"].alias("uri"),
                         tokens.cast("long").alias("tokens"))
        flat = (F if flat is None else flat).when(part["kind"] == kind, found)
    return flat.otherwise(F.raise_error(F.concat(F.lit("unknown part: "), F.coalesce(part["kind"], F.lit("null")))))


def text_parts(text: Column) -> Column:
    """Plain text as the only part of a turn."""
    unused = [F.lit(None)] * 5
    return F.array(F.struct(F.lit("text"), text, *unused).cast(PART))


def format_turns(turns: DataFrame, parts: Column, conversation: str = "conv_id", turn: str = "turn",
                 role: str = "role") -> DataFrame:
    """One row per turn: conversation, turn, piece, loss_start, loss_end, attachments.

    A conversation's formatted text is its pieces in the order of ``turn``,
    nulls first and equal turns by piece. What lies from ``loss_start`` up to
    ``loss_end`` in a piece is trained on: what an assistant says, without
    marks. ``attachments`` lists kind, uri and tokens of the piece's
    placeholders in order. ``parts`` is an array of ``PART``; null parts, texts
    and roles count as empty. An empty table gives no rows.
    """
    flat = F.transform(F.coalesce(parts, F.array().cast(f"array<{PART}>")), _visit)
    rows = turns.select(F.col(conversation).alias("conversation"), F.col(turn).alias("turn"),
                        F.coalesce(F.col(role), F.lit("")).alias("_role"), flat.alias("_flat"))
    start, middle, end = OTHER
    opening, closing = F.concat(F.lit(start), escape(F.col("_role")), F.lit(middle)), F.lit(end)
    for name, (before, behind) in ROLE_MARKS.items():
        opening = F.when(F.col("_role") == name, before).otherwise(opening)
        closing = F.when(F.col("_role") == name, behind).otherwise(closing)
    rows = rows.select("conversation", "turn", "_role", "_flat", opening.alias("_opening"), closing.alias("_closing"),
                       F.array_join(F.transform("_flat", lambda p: p["text"]), "").alias("_content"))
    said = F.length("_opening")
    attached = F.filter("_flat", lambda p: p["tokens"].isNotNull())
    return rows.select(
        "conversation", "turn", F.concat("_opening", "_content", "_closing").alias("piece"), said.alias("loss_start"),
        (said + F.when(F.col("_role") == "assistant", F.length("_content")).otherwise(0)).alias("loss_end"),
        F.transform(attached, lambda p: F.struct(p["kind"].alias("kind"), p["uri"].alias("uri"),
                                                 p["tokens"].alias("tokens"))).alias("attachments"))


def read_turns(formatted: DataFrame) -> DataFrame:
    """Role, text and trained text of every piece, with ``chars``, the piece's length; placeholders stay in the text."""
    piece = F.col("piece")
    start, middle, end = OTHER
    role = unescape(F.substring_index(F.substr(piece, F.lit(len(start) + 1)), middle, 1))
    # The first middle mark is the piece's own: a role is escaped, so it holds none.
    before, behind = F.locate(middle, piece) + len(middle) - 1, F.lit(len(end))
    for name, (opening, closing) in ROLE_MARKS.items():
        mine = piece.startswith(opening)
        role = F.when(mine, name).otherwise(role)
        before, behind = F.when(mine, len(opening)).otherwise(before), F.when(mine, len(closing)).otherwise(behind)
    text = F.substr(piece, before + 1, F.length(piece) - before - behind)
    trained = F.substr(piece, F.col("loss_start") + 1, F.col("loss_end") - F.col("loss_start"))
    return formatted.select("conversation", "turn", role.alias("role"), unescape(text).alias("text"),
                            unescape(trained).alias("trained"), F.length(piece).cast("long").alias("chars"))


def conversation_digests(formatted: DataFrame, conversation: str = "conv_id") -> DataFrame:
    """Per conversation: turns and a digest of them, trained characters and a digest of them, formatted characters.

    A conversation is digested as a stream by one task, which holds a batch of
    its turns at a time, however long it is.
    """
    limit_text_batches(formatted.sparkSession)
    kind = formatted.schema["conversation"].dataType
    ordered = read_turns(formatted.repartition("conversation").sortWithinPartitions("conversation", "turn", "piece"))
    names = [conversation, "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, n = None, 0

        def ended() -> tuple:
            return current, n, turns.hexdigest(), trained_chars, trained.hexdigest(), chars

        for batch in batches:
            done = []
            columns = (batch.column(i).to_pylist() for i in (0, 2, 3, 4, 5))
            for key, role, text, said, length in zip(*columns):
                if not n or key != current:
                    if n:
                        done.append(ended())
                    current, n, turns, trained, trained_chars, chars = key, 0, hashlib.sha256(), hashlib.sha256(), 0, 0
                n, chars, trained_chars = n + 1, chars + length, trained_chars + len(said)
                turns.update(f"{role}\n{text}\n".encode())
                trained.update(said.encode())
            if done:
                yield rows_of(done, batch)
        if n:
            yield rows_of([ended()], batch)

    def rows_of(done: list[tuple], like: pa.RecordBatch) -> pa.RecordBatch:
        keys, *rest = zip(*done)
        return pa.RecordBatch.from_arrays([pa.array(keys, like.column(0).type), *map(pa.array, rest)], names=names)

    return ordered.mapInArrow(digest, f"`{conversation}` {kind.simpleString()}, n_turns long, turns_sha256 string, "
                                      "loss_chars long, loss_sha256 string, formatted_chars long")


def formatted_report(turns: DataFrame) -> DataFrame:
    """Format ``turns`` (conv_id, turn, role, text), write them to the shared folder and digest what was written."""
    path = f"{work_dir(turns.sparkSession, 'chat')}/{uuid.uuid4().hex}"
    format_turns(turns, text_parts(F.col("text"))).write.parquet(path)
    return conversation_digests(turns.sparkSession.read.parquet(path))
