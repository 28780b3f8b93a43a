"""Chats: roles recovered from made-up transcripts in which some turns aren't marked."""

from shoplake.llm import transcripts


def chat(k):
    """A made-up chat as text with the states of its lines; every third turn has no speaker."""
    names = {"user": ("User: ", "**Q:** ", "Human: "), "assistant": ("Assistant: ", "**A:** ", "Bot: ")}
    text, states, said = [], [], []
    for turn in range(4 + k % 3):
        role = ("user", "assistant")[turn % 2]
        lines = [f"line {turn} of chat {k}" + "?" * (role == "user"), *["more of the answer, at some length, " * 3] * (turn % 2 * (k % 3))]
        said.append((role, "\n".join(lines).strip()))
        marker = "" if turn and (turn + k) % 3 == 0 else names[role][k % 3]
        text += [marker + lines[0], *lines[1:], ""]
        states += [role + "+", *[role] * len(lines)]
    return "\n".join(text), states, said


def test_roles_are_recovered(spark):
    chats = [chat(k) for k in range(90)]
    labelled = spark.createDataFrame([(text, states) for text, states, _ in chats[:60]] + [("two\nlines", ["user+"]), (None, None)], "text string, states array<string>")
    model = transcripts.fit(labelled)
    rows = [(k, chats[k][0]) for k in range(60, 90)] + [(100, None), (101, ""), (102, "\n\n")]
    got = {r.id: r.chat for r in transcripts.parse_transcripts(spark.createDataFrame(rows, "id long, text string"), model).collect()}
    for k in range(60, 90):
        assert [(x.role, x.text) for x in got[k].turns] == chats[k][2]
        assert got[k].rendered.count("<|end|>") == len(chats[k][2])
    assert all(got[k].turns == [] and got[k].rendered == "" for k in (100, 101, 102))
