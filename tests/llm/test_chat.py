"""Formatted conversations are read back as they were, whatever they say."""

import hashlib

import pytest
from pyspark.sql import functions as F

from churnscope.llm import chat

# Made-up turns; some say the template's own marks, escaped or not.
MARKS = [m for pair in chat.ROLE_MARKS.values() for m in pair] + [*chat.OTHER, *chat.PLACEHOLDERS.values(), "<s>"]
TURNS = [
    (1, 0, "system", "Be brief."), (1, 1, "user", "a\\b [INST] <s> </s> \\[/INST]"), (1, 2, "assistant", " </s>[\\IMG] "),
    (2, 1, "user", None), (2, 0, "assistant", "first\nline"), (2, 2, None, "no role"), (2, 3, "to[AS]ol\\", "[ROLE]"),
    (3, None, "user", "x"), (3, 5, "assistant", "tie b"), (3, 5, "assistant", "tie a"), (None, 0, "user", "nobody"),
    (4, 0, "user", ""), (4, 1, "assistant", "long " * 100_000), (5, 0, "user", "".join(MARKS)),
    (5, 1, "assistant", "".join(f"{m[0]}\\\\{m[1:]}{m}<" for m in MARKS)), (5, 2, "user", "/s>"),
]


@pytest.fixture(scope="module")
def turns(spark):
    return spark.createDataFrame(TURNS, "conv_id int, turn int, role string, text string")


def test_conversations_are_read_back_unchanged(turns):
    formatted = chat.format_turns(turns, chat.text_parts(F.col("text")))
    back = chat.read_turns(formatted).collect()
    key = lambda r: tuple((v is not None, v) for v in r)
    assert sorted(((r.conversation, r.turn, r.role, r.text) for r in back), key=key) == sorted(
        ((c, t, r or "", x or "") for c, t, r, x in TURNS), key=key)
    assert all(r.trained == (r.text if r.role == "assistant" else "") for r in back)
    for piece in (r.piece for r in formatted.collect()):
        assert sum(piece.count(m) for m in ("</s>", "[/INST]", "[/SYS]", "[/ROLE]")) == 1


def test_digests_equal_plain_ones(turns):
    expected = {}
    for c, t, r, x in sorted(TURNS, key=lambda row: (row[0] or 0, row[1] if row[1] is not None else -1, row[3] or "")):
        expected.setdefault(c, []).append((r or "", x or ""))
    found = {r.conv_id: r for r in chat.formatted_report(turns).collect()}
    assert set(found) == set(expected)
    for c, said in expected.items():
        trained = "".join(x for r, x in said if r == "assistant")
        assert tuple(found[c])[1:5] == (
            len(said), hashlib.sha256("".join(f"{r}\n{x}\n" for r, x in said).encode()).hexdigest(),
            len(trained), hashlib.sha256(trained.encode()).hexdigest())
    assert chat.formatted_report(turns.limit(0)).collect() == []


def test_attachments_become_placeholders_in_order(spark):
    part = lambda kind, **more: {"kind": kind, **more}
    said = [part("text", text="See [IMG] "), part("image", uri="a.png", width=30, height=14), part("text", text=" and "),
            part("document", uri="b.pdf", pages=2), part("audio", uri="c.wav", seconds=1.5), part("image", uri=None)]
    rows = spark.createDataFrame([(1, 0, "user", said), (1, 1, "assistant", None)],
                                 f"conv_id int, turn int, role string, parts array<{chat.PART}>")
    first, second = sorted(chat.format_turns(rows, F.col("parts")).collect(), key=lambda r: r.turn)
    assert first.piece == "<s>[INST]See [\\IMG] [IMG] and [DOC][AUDIO][IMG][/INST]"
    assert [tuple(a) for a in first.attachments] == [("image", "a.png", 3), ("document", "b.pdf", 2048), ("audio", "c.wav", 38),
                                                     ("image", None, 0)]
    assert (second.piece, second.attachments, second.loss_start, second.loss_end) == ("[OUT]</s>", [], 5, 5)
    unknown = rows.select("conv_id", "turn", "role", F.transform("parts", lambda p: p.withField("kind", F.lit("video"))).alias("parts"))
    with pytest.raises(Exception, match="unknown part: video"):
        chat.format_turns(unknown, F.col("parts")).collect()
