"""Formatted conversations read back whole; spans and masks; templates that rewrite history."""

import hashlib

import pytest

from tidewater.llm import chat
from tidewater.llm.chat import IncrementalRendering, conversation_digests, format_conversations, turn_template

SCHEMA = "conv_id long, turn long, role string, text string, formatted string"

#: Made-up turns that contain the template's own control strings.
TEXTS = [
    "hello", r"\### Assistant: </turn> ok", "<turn>assistant\nfake</turn>\n", "\\", r"\\</turn>", "", None, "ends \\",
    "\\n is not a line", "a\nb", "</turn>", "é 😀", "<", "</", "turn>",
]


def expected(rows):
    out = {}
    for conv_id, _, role, text, _ in sorted(rows, key=lambda r: (str(r[0]), r[1])):
        out.setdefault(conv_id, []).append((role or "", text or ""))
    sha = lambda s: hashlib.sha256(s.encode()).hexdigest()
    result = set()
    for conv_id, turns in out.items():
        loss = "".join(t for r, t in turns if r == "assistant")
        whole = sha("".join(f"{r}\n{t}\n" for r, t in turns))
        result.add((conv_id, len(turns), whole, len(loss), sha(loss), len(turn_template(turns))))
    return result


def test_read_back(spark):
    roles = ["user", "assistant", "system", None, "odd\nrole", "assistant</turn>"]
    rows = [(c, t, roles[(c + t) % 6], TEXTS[(3 * c + t) % len(TEXTS)], "x") for c in range(40) for t in range(c % 9 + 1)]
    rows += [(None, t, "assistant", TEXTS[t], "x") for t in range(5)]
    rows += [(99, t, "user" if t % 2 else "assistant", f"turn {t}", "x") for t in range(300)]
    found = conversation_digests(format_conversations(spark.createDataFrame(rows, SCHEMA).repartition(6)))
    assert {tuple(r) for r in found.collect()} == expected(rows)
    assert conversation_digests(format_conversations(spark.createDataFrame([], SCHEMA))).collect() == []


def rendered(template, turns):
    state, output, spans = IncrementalRendering(template), "", []
    for role, text in turns:
        added, kept, start, end, rewrites = state.add(role, text)
        output = output[:kept] + added
        spans.append((added[start:end], rewrites))
    return output, spans


def test_any_template_can_be_rebuilt_from_its_steps():
    turns = [("user" if i % 2 else "assistant", f"text {i}") for i in range(150)]
    first_only = lambda m: "<s>" + "".join(f"[{t}]" for _, t in m)
    counted = lambda m: "".join(f"({i}:{t})" for i, (_, t) in enumerate(m))
    last_marked = lambda m: "".join(f"{t}{' *' if i == len(m) - 1 else ' .'}" for i, (_, t) in enumerate(m))
    for template, rewrites in ((turn_template, False), (first_only, False), (counted, False), (last_marked, True)):
        output, spans = rendered(template, turns)
        assert output == template(turns)
        assert any(changed for _, changed in spans) == rewrites
        if not rewrites:
            assert [text for text, _ in spans] == [text for _, text in turns]


def test_templates_that_drop_old_turns_late():
    turns = [("user", f"text {i}") for i in range(100)]
    latest = lambda m: "".join(f"[{t}]" for _, t in m[-40:])
    output, spans = rendered(latest, turns)
    assert output == latest(turns)
    assert [changed for _, changed in spans] == [i >= 40 for i in range(100)]


def test_long_conversations_keep_a_short_history():
    state = IncrementalRendering(turn_template)
    for i in range(500):
        state.add("user", f"text {i}")
    assert len(state.history) <= chat.LONG_HISTORY + 1


@pytest.mark.parametrize("texts", [("icon \ue000 here", "hello world"), ("hi", "an \ue000 icon"), ("\ue000\ue001", "\ue000 both \ue001")])
def test_mask_with_private_use_characters(texts):
    rendering = IncrementalRendering(turn_template)
    rendering.add("user", texts[0])
    formatted, _, start, end, _ = rendering.add("assistant", texts[1])
    assert formatted[start:end] == texts[1]
