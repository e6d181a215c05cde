"""Formatted conversations against a plain version and an exact round trip. All turns are made up."""

import hashlib
import random
from itertools import groupby

import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from daybook.llm import chat_format

PIECES = ["</s>", "[INST]", "[/INST]", "<s>", "[SYS]", "[ROLE]", "[/ROLE]", "\\", "[", "<", "/", "INST]", "s>", "é", "漢", " ok ", "\n", ""]
TEXTS = st.none() | st.lists(st.sampled_from(PIECES), max_size=8).map("".join)
ROLES = st.sampled_from(["user", "assistant", "system", None, "", "tool", "[/ROLE]", "a\nb"])


def plain(turns):
    """The formatted text of turns, put together one by one."""
    return b"".join(chat_format.header(role or "") + chat_format.escape((text or "").encode()) + b"</s>" for role, text in turns)


@given(st.lists(st.tuples(ROLES, TEXTS), min_size=1, max_size=12))
def test_assembled_bytes(turns):
    out, starts, spans = chat_format.assemble(*(pa.array(column, pa.string()) for column in zip(*turns, strict=True)))
    assert out.tobytes() == plain(turns)
    whole = [((role or "").encode(), (text or "").encode()) for role, text in turns]
    assert list(chat_format.read_turns(out.tobytes())) == whole
    assert [chat_format.unescape(out[a:b].tobytes()) for a, b in spans] == [text for _, text in whole]
    assert [out[a:b].tobytes() for a, b in zip(starts, starts[1:])] == [plain([turn]) for turn in turns]


def made_up_rows():
    rng = random.Random(3)
    roles = ["user", "assistant", "system", None, "tool"]
    rows = []
    for conversation in [None, *range(60)]:
        for turn in range(rng.randrange(1, 9)):
            text = "".join(rng.choices(PIECES, k=rng.randrange(12)))
            rows.append((conversation, turn, rng.choice(roles), text if rng.random() < 0.9 else None))
    rows += [(7, 9000 + turn, "assistant", "late " * turn) for turn in range(40)]  # goes on in a further part
    rows += [(8, None, "user", "no number"), rows[5], rows[5], (9, 3, "assistant", "long " * 100_000)]
    return rows


def by_conversation(rows):
    low = [(key is not None, key or 0, turn is not None, turn or 0, role is not None, role or "", text is not None, text or "") for key, turn, role, text in rows]
    ordered = [row for _, row in sorted(zip(low, rows, strict=True), key=lambda pair: pair[0])]
    return {key: [row[2:] for row in own] for key, own in groupby(ordered, key=lambda row: row[0])}


@pytest.mark.parametrize("row_bytes, copy_bytes, batch", [(64 << 20, 4 << 20, 10_000), (300, 37, 7)])
def test_conversations_match_plain_version(spark, monkeypatch, row_bytes, copy_bytes, batch):
    monkeypatch.setattr(chat_format, "ROW_BYTES", row_bytes)
    monkeypatch.setattr(chat_format, "COPY_BYTES", copy_bytes)
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", batch)
    rows = made_up_rows()
    table = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string").repartition(6)
    try:
        formatted = chat_format.format_conversations(table).collect()
        digests = {row.conv_id: row for row in chat_format.conversation_digests(table).collect()}
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    expected = by_conversation(rows)
    assert digests.keys() == expected.keys()
    for key, turns in expected.items():
        own = sorted((row for row in formatted if row.conv_id == key), key=lambda row: (row.part, row.piece))
        assert "".join(row.formatted for row in own).encode() == plain(turns)
        assert len(own) == len({(row.part, row.piece) for row in own}) and sum(row.n_turns for row in own) == len(turns)
        learnt = "".join(text or "" for role, text in turns if role == "assistant")
        marked = [row.formatted.encode()[span.start : span.end] for row in own for span in row.loss]
        assert b"".join(map(chat_format.unescape, marked)).decode() == learnt
        told = "".join(f"{role or ''}\n{text or ''}\n" for role, text in turns)
        assert tuple(digests[key])[1:] == (
            len(turns), hashlib.sha256(told.encode()).hexdigest(), len(learnt),
            hashlib.sha256(learnt.encode()).hexdigest(), len(plain(turns).decode()),
        )
    if row_bytes > 1000:
        assert len([row for row in formatted if row.conv_id not in (7, 8)]) == len(expected) - 2


def test_empty_table(spark):
    table = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    assert chat_format.conversation_digests(table).collect() == []
