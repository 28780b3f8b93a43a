"""Chat transcripts as plain text, parsed into turns and rendered in one form.

Exported chats mark speakers in many ways, and not at every turn. A hidden Markov model reads a
transcript line by line: its states say who speaks and whether a turn begins, and each line shows a
speaker marker (or none) and a few traits. The likeliest path of states (Viterbi) gives the turns.
Its probabilities are counts over labelled transcripts.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

ROLES = ("system", "user", "assistant")
STATES = [(role, begins) for role in ROLES for begins in (True, False)]
#: How speakers are named at the start of a line.
MARKERS = {
    "system": ("system", "instructions", "context"),
    "user": ("user", "human", "customer", "question", "q", "you", "me"),
    "assistant": ("assistant", "ai", "bot", "agent", "answer", "a", "model"),
}
MARKER = re.compile(r"\s*(?:[#*<\[|]+\s*)?(" + "|".join(sorted((x for names in MARKERS.values() for x in names), key=len, reverse=True)) + r")\s*(?:[*>\]|]*\s*:\s*[*]*|[>\]|]+)\s*", re.IGNORECASE)
SPEAKER = {name: k + 1 for k, role in enumerate(ROLES) for name in MARKERS[role]}
FEATURES = (4, 2, 2, 5)  # values of: marker, follows an empty line, ends with a question mark, length
CHAT = T.StructType().add("turns", T.ArrayType(T.StructType().add("role", "string").add("text", "string"))).add("rendered", "string")
TURN = "<|{role}|>\n{text}\n<|end|>\n"


def observe(lines: list[str]) -> np.ndarray:
    """A row of FEATURES for each line."""
    out = np.zeros((len(lines), len(FEATURES)), np.int64)
    for k, line in enumerate(lines):
        marker = MARKER.match(line)
        size = len(line.strip())
        out[k] = SPEAKER[marker[1].lower()] if marker else 0, k > 0 and not lines[k - 1].strip(), line.rstrip().endswith("?"), 0 if not size else 1 + (size > 40) + (size > 120) + (size > 400)
    return out


@dataclass
class Model:
    start: np.ndarray  # logarithms of probabilities, by state
    follow: np.ndarray
    show: list[np.ndarray]  # for each feature by state and value

    def path(self, seen: np.ndarray) -> list[int]:
        """The likeliest states."""
        shown = sum(table[:, seen[:, k]] for k, table in enumerate(self.show)).T
        best, back = self.start + shown[0], np.zeros((len(seen), len(STATES)), np.int8)
        for k in range(1, len(seen)):
            ways = best[:, None] + self.follow
            back[k] = ways.argmax(0)
            best = ways.max(0) + shown[k]
        states = [int(best.argmax())]
        for k in range(len(seen) - 1, 0, -1):
            states.append(int(back[k, states[-1]]))
        return states[::-1]


def fit(labelled: DataFrame) -> Model:
    """Count over transcripts with `text` and `states`: for each line the role, with a `+` where a turn begins.

    Rows whose states don't match their lines are left out. Every count starts at a half, so nothing is impossible
    but a transcript that begins within a turn.
    """
    names = {role + "+" * begins: k for k, (role, begins) in enumerate(STATES)}
    n = len(STATES)
    size = n + n * n + n * sum(FEATURES)

    def count(batches):
        total = np.zeros(size, np.int64)
        for batch in batches:
            for text, states in zip(batch.column("text").to_pylist(), batch.column("states").to_pylist(), strict=True):
                lines = (text or "").split("\n")
                own = np.array([names.get(x, -1) for x in states or []], np.int64)
                if len(own) != len(lines) or (own < 0).any():
                    continue
                total[own[0]] += 1
                np.add.at(total, n + own[:-1] * n + own[1:], 1)
                at = n + n * n
                for values, width in zip(observe(lines).T, FEATURES, strict=True):
                    np.add.at(total, at + own * width + values, 1)
                    at += n * width
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(size)), pa.array(total)], ["cell", "n"])

    total = np.full(size, 0.5)
    for cell, k in labelled.select("text", "states").mapInArrow(count, "cell long, n long").groupBy("cell").agg(F.sum("n")).collect():
        total[cell] += k
    shares = lambda x: np.log(x / x.sum(-1, keepdims=True))
    start = shares(total[:n]) + np.array([0 if begins else -np.inf for _, begins in STATES])
    follow = total[n : n + n * n].reshape(n, n)
    for a, (role, _) in enumerate(STATES):
        for b, (next_role, begins) in enumerate(STATES):
            if not begins and role != next_role:
                follow[a, b] = 1e-12  # only a first line changes the speaker
    show, at = [], n + n * n
    for width in FEATURES:
        show.append(shares(total[at : at + n * width].reshape(n, width)))
        at += n * width
    return Model(start, shares(follow), show)


def turns(text: str, model: Model) -> Iterator[dict[str, str]]:
    """The turns of a transcript, without speaker markers and outer white space; empty ones are left out."""
    lines = text.split("\n")
    role, kept = "", []
    for line, state in zip([*lines, ""], [*model.path(observe(lines)), None], strict=True):
        if state is None or STATES[state][1]:
            if said := "\n".join(kept).strip():
                yield {"role": role, "text": said}
            kept = []
            if state is None:
                return
            role = STATES[state][0]
            line = MARKER.sub("", line, count=1) if MARKER.match(line) else line
        kept.append(line)


def parse_transcripts(transcripts: DataFrame, model: Model, name: str = "chat") -> DataFrame:
    """The rows with a struct column `name`: their turns, and the whole chat rendered with TURN.

    A null or empty text has no turns. A column called `name` is replaced.
    """
    transcripts = transcripts.drop(name)

    def parse(batches):
        for batch in batches:
            found = [list(turns(text or "", model)) for text in batch.column("text").to_pylist()]
            chats = [{"turns": x, "rendered": "".join(TURN.format(**turn) for turn in x)} for x in found]
            kind = pa.struct([("turns", pa.list_(pa.struct([("role", pa.string()), ("text", pa.string())]))), ("rendered", pa.string())])
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(chats, kind)], [*batch.schema.names, name])

    return transcripts.mapInArrow(parse, T.StructType([*transcripts.schema, T.StructField(name, CHAT)]))
