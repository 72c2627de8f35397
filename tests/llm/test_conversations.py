"""Repairs of made-up conversations whose cheapest edits can be told by hand."""

import hashlib

from quaystar.llm import conversations

CASES = {
    # Sound, with a turn number missing.
    1: [(0, "system", "Be kind."), (1, "user", "Hi!"), (3, "assistant", "Hello.")],
    # Blank and repeated rows go.
    2: [(0, "user", "Hi!"), (0, "user", "Hi!"), (1, "assistant", " \t"), (2, "assistant", "Hello.")],
    # The second user row becomes the assistant's.
    3: [(0, "user", "Hi!"), (1, "user", "Hello.")],
    # A row that breaks off is deleted, and its answer with it.
    4: [(0, "user", "How"), (1, "assistant", "Well.")],
    5: [(None, None, None), (None, "user", "Yes?")],
    6: [(k, ("user", "assistant")[k % 2], f"Turn {k}.") for k in range(3001)],
}
WANT = {  # gaps, blank, duplicate, truncated, illegal, cost, audit
    1: (1, 0, 0, 0, 0, 0, "KKK"),
    2: (0, 1, 1, 0, 2, 4, "KDDK"),
    3: (0, 0, 0, 0, 1, 1, "KR"),
    4: (0, 0, 0, 1, 0, 4, "DD"),
    5: (0, 1, 0, 0, 1, 4, "DD"),
    # The last question has no answer.
    6: (0, 0, 0, 0, 0, 2, "K" * 3000 + "D"),
}


def run(spark, rows):
    df = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, audit string").repartition(3)
    checked = conversations.check_conversations(df)
    return {r[0]: tuple(r)[1:] for r in checked.collect()}, conversations.repair_conversations(df, checked)


def test_repairs(spark):
    rows = [(key, *row, "x") for key, own in CASES.items() for row in own] + [(None, 0, "tool", "What?", None)]
    got, repaired = run(spark, rows)
    for key, want in WANT.items():
        assert got[key] == want, key
    assert got[None][5:] == (2, "D")
    texts = {}
    for r in repaired.collect():
        texts.setdefault(r.conv_id, []).append((r.place, f"{r.role}:{r.text}"))
    assert sorted(texts) == [1, 2, 3, 6] and [t for _, t in texts[3]] == ["user:Hi!", "assistant:Hello."]
    digests = {r.conv_id: r.sha256 for r in conversations.digest_conversations(repaired).collect()}
    assert digests == {k: hashlib.sha256("\n".join(t for _, t in sorted(v)).encode()).hexdigest() for k, v in texts.items()}


def test_inserted_turns_and_small_batches(spark, monkeypatch):
    """Run in this process, with dear deletions, so that a missing answer is added."""
    monkeypatch.setattr(conversations, "DELETE_COST", 20)
    monkeypatch.setattr(conversations, "ROWS_AT_ONCE", 2)
    own = [("user", "Hi!"), ("system", "Wait."), ("user", "And?")]
    rows = spark.createDataFrame([(key, k, *row) for key in range(5) for k, row in enumerate(own)], "conv_id long, turn long, role string, text string")
    columns = ("conv_id", "turn", "role", "text")
    marked = conversations._marked_rows(rows, *columns).toArrow()
    for size in (1, 4, 100):
        reports = [r for b in conversations._reports(iter(marked.to_batches(size))) for r in b.to_pylist()]
        assert sorted(r["id"] for r in reports) == list(range(5)) and {(r["cost"], r["audit"]) for r in reports} == {(6, "KRKI")}
    checked = spark.createDataFrame([(r["id"], r["audit"]) for r in reports], "conv_id long, audit string")
    both = conversations._rows_after_audits(rows, checked, *columns).toArrow()
    repaired = [r for b in conversations._repaired(iter(both.to_batches(3))) for r in b.to_pylist()]
    want = [(1, "user", "Hi!"), (2, "assistant", "Wait."), (3, "user", "And?"), (4, "assistant", "")]
    assert [(r["place"], r["role"], r["text"]) for r in repaired] == want * 5


def test_no_rows(spark):
    got, repaired = run(spark, [])
    assert got == {} and conversations.digest_conversations(repaired).count() == 0
