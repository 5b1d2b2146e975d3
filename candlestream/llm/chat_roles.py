"""Chat transcripts to turns: a hidden Markov model over lines recovers who speaks.

Each line with a visible character is observed by four features: its speaker marker (``User:``, ``### Response``, a
name ...), whether an empty line stands before it, whether it ends as a question, and its length. Hidden states are
the three roles, each at the first line of a turn or inside one. Start, transition and feature probabilities are
counted from labelled transcripts; Viterbi's algorithm finds the most probable states of a whole transcript, which are
then written as turns in one canonical form.

Null and blank transcripts have no turns and render as an empty text. Ties go to the state listed first. Repeated rows
get the same turns. Without labelled transcripts the smoothed model still follows role markers through ``PRIOR``.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from .rows import append_struct

ROLES = ("system", "user", "assistant")
#: A state is a role at a turn's first line (even numbers) or at a later line (odd numbers).
STATES = tuple((role, first) for role in ROLES for first in (True, False))

#: Words that name a role in front of a line.
ROLE_WORDS = {
    "system": "system instructions context prompt",
    "user": "user human question q instruction input customer me you prompter",
    "assistant": "assistant ai answer a response output bot chatbot model gpt agent",
}
WORD_ROLE = {word: role for role, words in ROLE_WORDS.items() for word in words.split()}
MARKER = re.compile(
    r"\s*(?:"
    r"(?:\*\*|__)?[\[(<|#]*\s*(?P<named>[^\W\d_][\w .-]{0,30}?)\s*[\])>|]*(?:\*\*|__)?\s*:(?:\*\*|__)?(?=\s|\Z)"
    r"|#{2,}\s*(?P<headed>[^\W\d_]+)\s*\Z"
    r"|<\|(?:im_start\|>)?\s*(?P<tagged>[^\W\d_]+)(?:\|>)?(?=\s|\Z)"
    r")\s*")
MARKERS = (*ROLES, "first name", "other name", "none")
FEATURES = (len(MARKERS), 2, 2, 4)
SMOOTHING = 0.5
#: Counts that stand for a line whose marker names its role, before any labelled transcript is seen.
PRIOR = 20.0
RESULT = "turns array<struct<role string, text string>>, rendered string"


class Line(NamedTuple):
    """A line as it stands (``whole``), without its marker (``text``), and its features."""

    whole: str
    text: str
    marker: int
    gap: int
    question: int
    length: int


class RoleModel(NamedTuple):
    """Log probabilities: ``start[state]``, ``change[from, to]`` and for each feature ``[state, value]``."""

    start: np.ndarray
    change: np.ndarray
    features: list[np.ndarray]


def read_lines(transcript: str | None) -> list[Line]:
    """The lines with a visible character, each with the empty lines before it as line breaks.

    Where role words mark both the user and the assistant, other names before a colon are text, not speakers.
    """
    seen, gap = [], 0
    for line in (transcript or "").split("\n"):
        if not line.strip():
            gap += 1
            continue
        found = MARKER.match(line)
        name = (found["named"] or found["headed"] or found["tagged"]).lower() if found else ""
        seen.append((line, gap, found, name, WORD_ROLE.get(name.split()[0]) if name else None))
        gap = 0
    speakers = not {"user", "assistant"} <= {role for *_, role in seen}
    lines, names = [], []
    for line, gap, found, name, role in seen:
        text, marker = line, MARKERS.index("none")
        if role:
            marker = MARKERS.index(role)
        elif found and found["named"] and speakers:
            if name not in names:
                names.append(name)
            marker = MARKERS.index("first name" if name == names[0] else "other name")
        if marker != MARKERS.index("none"):
            text = line[found.end():]
        breaks, question = "\n" * gap, text.rstrip().endswith("?")
        lines.append(Line(breaks + line, breaks + text, marker, int(gap > 0), int(question), min(len(text) // 40, 3)))
    return lines


def transition_counts(roles: list[str], firsts: list[bool]) -> Counter:
    states = [STATES.index(x) for x in zip(roles, firsts)]
    return Counter([("start", 0, states[0]), *(("change", a, b) for a, b in zip(states, states[1:]))])


def fit_roles(labelled: DataFrame, text: str = "text", roles: str = "roles", firsts: str = "firsts") -> RoleModel:
    """Counts from transcripts whose lines with a visible character have a role and a flag for a turn's first line.

    ``roles`` and ``firsts`` are arrays with one entry for each such line; rows where the numbers differ are left out.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: Counter = Counter()
        for batch in batches:
            for transcript, names, begun in zip(*(batch.column(i).to_pylist() for i in range(3))):
                lines = read_lines(transcript)
                if not lines or len(names or []) != len(lines) or len(begun or []) != len(lines):
                    continue
                sums += transition_counts(names, begun)
                for line, name, first in zip(lines, names, begun):
                    state = STATES.index((name, first))
                    sums.update((f"{k}", state, value) for k, value in enumerate(line[2:]))
        keys = list(sums)
        yield pa.RecordBatch.from_arrays(
            [pa.array([k[0] for k in keys], pa.string()), pa.array([k[1] for k in keys], pa.int64()),
             pa.array([k[2] for k in keys], pa.int64()), pa.array([sums[k] for k in keys], pa.int64())],
            names=["what", "state", "value", "n"])

    found = (
        labelled.select(text, roles, firsts)
        .mapInArrow(count, "what string, state long, value long, n long")
        .groupBy("what", "state", "value").agg(F.sum("n").alias("n")).collect()  # one row per parameter of the model
    )
    n = len(STATES)
    tables = {"start": np.full((1, n), SMOOTHING), "change": np.full((n, n), SMOOTHING)}
    tables |= {f"{k}": np.full((n, size), SMOOTHING) for k, size in enumerate(FEATURES)}
    for state, (role, first) in enumerate(STATES):
        tables["0"][state, MARKERS.index(role if first else "none")] += PRIOR
    for row in found:
        tables[row.what][row.state, row.value] += row.n
    # A turn goes on only in its own role.
    for a, (role, _) in enumerate(STATES):
        for b, (other, first) in enumerate(STATES):
            if not first and role != other:
                tables["change"][a, b] = 1e-9
    tables["start"][0, 1::2] = 1e-9
    logs = {k: np.log(x / x.sum(axis=1, keepdims=True)) for k, x in tables.items()}
    return RoleModel(logs["start"][0], logs["change"], [logs[f"{k}"] for k in range(len(FEATURES))])


def most_probable(lines: list[Line], model: RoleModel) -> list[int]:
    """Viterbi's algorithm: the most probable sequence of states."""
    seen = np.array([line[2:] for line in lines])
    fit = sum(table[:, seen[:, k]].T for k, table in enumerate(model.features))
    best = model.start + fit[0]
    back = np.zeros((len(lines), len(STATES)), dtype=np.int64)
    for at in range(1, len(lines)):
        paths = best[:, None] + model.change
        back[at] = paths.argmax(axis=0)
        best = paths.max(axis=0) + fit[at]
    states = [int(best.argmax())]
    for at in range(len(lines) - 1, 0, -1):
        states.append(int(back[at, states[-1]]))
    return states[::-1]


def turns_of(transcript: str | None, model: RoleModel) -> list[tuple[str, str]]:
    """Role and text of every turn; only a turn's first line loses its marker."""
    lines = read_lines(transcript)
    turns: list[tuple[str, list[str]]] = []
    for line, state in zip(lines, most_probable(lines, model) if lines else []):
        role, first = STATES[state]
        first = first or not turns
        if first:
            turns.append((role, []))
        turns[-1][1].append(line.text if first else line.whole)
    return [(role, "\n".join(parts).strip()) for role, parts in turns]


def rendered(turns: list[tuple[str, str]]) -> str:
    """The canonical form: each turn between a role tag and an end tag."""
    return "".join(f"<|{role}|>\n{text}\n<|end|>\n" for role, text in turns)


def with_turns(
    transcripts: DataFrame, model: RoleModel, text: str = "text", result: str = "chat", keep: list[str] | None = None
) -> DataFrame:
    """``transcripts`` with a struct column ``result`` of the turns found and their canonical text."""
    at = transcripts.columns.index(text)
    table = transcripts.sparkSession.sparkContext.broadcast(model)
    fields = StructType.fromDDL(RESULT)
    turn = pa.struct([("role", pa.string()), ("text", pa.string())])

    def parse(batch: pa.RecordBatch) -> pa.StructArray:
        found = [turns_of(x.as_py(), table.value) for x in batch.column(at)]
        turns = pa.array([[{"role": r, "text": t} for r, t in x] for x in found], pa.list_(turn))
        return pa.StructArray.from_arrays([turns, pa.array(map(rendered, found), pa.string())], names=fields.names)

    return append_struct(transcripts, result, fields, parse, keep)
