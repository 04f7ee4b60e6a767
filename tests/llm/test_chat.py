"""Chats folded from made-up event logs, and exact reading back."""

from varloom.llm import chat

LOG = "conv_id long, seq long, kind string, turn long, role string, text string"


def test_log_is_folded_to_final_messages(spark):
    events = [
        (1, 1, "message", 0, "user", "Hi"), (1, 2, "message", 1, "assistant", "Hel"), (1, 3, "delta", 1, None, "lo"),
        (1, 4, "message", 2, "user", "gone"), (1, 5, "regenerate", 1, None, None), (1, 7, "delta", 1, None, "day"),
        (1, 6, "delta", 1, None, "Good "), (1, 8, "message", 2, "user", "stays"), (2, 1, "delta", 0, "assistant", "only a delta"),
        (3, 1, "message", 0, "user", "a"), (3, 2, "message", 1, "assistant", "b"), (3, 3, "edit", 0, None, "c"), (4, 1, "message", 0, None, None),
    ]
    rows = chat.final_messages(spark.createDataFrame(events, LOG)).collect()
    assert sorted(((r.conv_id, r.turn, r.role, r.text) for r in rows), key=str) == [
        (1, 0, "user", "Hi"), (1, 1, "assistant", "Good day"), (1, 2, "user", "stays"), (2, 0, "assistant", "only a delta"),
        (3, 0, "user", "c"), (4, 0, None, "")]


def test_any_text_reads_back(spark):
    bits = ["<s>", "</s>", "[INST]", "[/INST]", "\\", "<\\s>", "<\\", "s>", "\n", "$1", "é", "", "[\\/INST]", "\\\\<s>"]
    texts = [a + b + c for a in bits for b in bits for c in ("", "\\", "</s>")] + ["long " * 100_000]
    rows = [(k % 9, k, ["assistant", "user", "a b\n<s>", ""][k % 4], t) for k, t in enumerate(texts)]
    chats = chat.formatted(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")).cache()
    for r in chat.read_back(chats).collect():
        own = [x for x in rows if x[0] == r.conv_id]
        assert [(t.role, t.text) for t in r.turns] == [x[2:] for x in own]
        assert "".join(r.learned) == "".join(x[3] for x in own if x[2] == "assistant")
        assert r.formatted.count("</s>") == len(own) and "[INST]" not in r.formatted


def test_no_events(spark):
    assert chat.transcripts(spark.createDataFrame([], LOG)).count() == 0
