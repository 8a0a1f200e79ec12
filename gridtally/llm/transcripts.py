"""Parse free-form chat transcripts into canonical turns with a hidden Markov model (HMM).

Each line has one of six hidden states: it starts or continues a system, user or assistant turn.
The observed features are its speaker marker, its preceding context and its shape. Viterbi decoding
combines these with the transition probabilities, so it can assign roles to unknown speakers and
ignore markers that are quoted or appear inside a code block.
"""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_join,
    col,
    format_string,
    regexp_replace,
    struct,
    transform,
)

from gridtally.llm.numerics import segment_bounds
from gridtally.llm.tasks import (
    Batches,
    as_bytes,
    lists,
    map_text_shards,
    records,
    sum_over_partitions,
    with_struct_fields,
)
from gridtally.llm.text import shards

ROLES = ("system", "user", "assistant")

# Speaker names that map directly to a role.
ROLE_NAMES = {
    "system": ("context", "developer", "instructions", "sys", "system"),
    "user": (
        "client",
        "customer",
        "human",
        "instruction",
        "me",
        "prompt",
        "q",
        "question",
        "user",
    ),
    "assistant": (
        "a",
        "agent",
        "ai",
        "answer",
        "assistant",
        "bot",
        "model",
        "response",
        "support",
    ),
}
_ROLE_BY_NAME = {name: role for role, names in ROLE_NAMES.items() for name in names}

# Observation label for an unknown speaker, keyed by its likely role.
_ROLE_PLACEHOLDERS = {"user": "first_voice", "assistant": "second_voice"}

_NAME_PATTERN = r"([^\W\d_][\w.'-]{0,19}(?: \w[\w.'-]{0,19})?)"

# Speaker marker formats. Each captures only the name and may be preceded by a timestamp.
_MARKER_STYLES = (
    rf"<\|im_start\|>{_NAME_PATTERN}$",
    rf"<\|{_NAME_PATTERN}\|>",
    rf"<{_NAME_PATTERN}>",
    rf"\[{_NAME_PATTERN}\]:?",
    rf"\*\*{_NAME_PATTERN}(?::\*\*|\*\*:)",
    rf"#{{1,4}} ?{_NAME_PATTERN}(?::|$)",
    rf"{_NAME_PATTERN} ?:(?!\S)",
)
_MARKER_PATTERN = re.compile(
    rf"(?:[\[(]?\d\d?:\d\d(?::\d\d)?[\])]? )?(?:{'|'.join(_MARKER_STYLES)}) ?"
)

TURN_START = "<|im_start|>"
TURN_END = "<|im_end|>"

# States 0 to 2 start a turn for each role, and states 3 to 5 continue one.
_N_STATES = 2 * len(ROLES)

# Pseudocounts used to initialise the model, with one column per state.
_SEED_STARTS = (30, 60, 5, 2, 3, 0.1)
_SEED_TRANSITIONS = (
    (1, 45, 4, 50, 0, 0),
    (1, 3, 46, 0, 50, 0),
    (1, 26, 3, 0, 0, 70),
) * 2
_SEED_FEATURES = (
    {
        "unmarked": (0, 0, 0, 95, 95, 95),
        "stray_marker": (0.2, 0.2, 0.2, 5, 5, 5),
        "system": (98, 0, 0, 0.02, 0.02, 0.02),
        "user": (0, 80, 0, 0.02, 0.02, 0.02),
        "assistant": (0, 0, 80, 0.02, 0.02, 0.02),
        "first_voice": (1, 19.5, 0.5, 0.1, 0.1, 0.1),
        "second_voice": (1, 0.5, 19.5, 0.1, 0.1, 0.1),
    },
    {
        "after_gap": (60, 50, 50, 20, 20, 20),
        "after_text": (39, 49, 49, 70, 70, 70),
        "after_colon": (1, 1, 1, 5, 5, 5),
        "in_code": (0, 0, 0, 5, 5, 5),
    },
    {
        "blank": (15, 15, 15, 25, 25, 25),
        "question": (2, 35, 5, 2, 20, 3),
        "short": (43, 30, 30, 38, 35, 32),
        "long": (40, 20, 50, 35, 20, 40),
    },
)
_OBSERVATIONS = {
    name: i for i, name in enumerate(n for feature in _SEED_FEATURES for n in feature)
}

# Counts are stored in one matrix with a column per state: a row of start counts, a row of
# transition counts per previous state, and a row of emission counts per observation.
_FIRST_OBSERVATION = 1 + _N_STATES
_SEED_COUNTS = np.array(
    [
        _SEED_STARTS,
        *_SEED_TRANSITIONS,
        *(row for feature in _SEED_FEATURES for row in feature.values()),
    ],
    np.float64,
)


class TranscriptLines(NamedTuple):
    """Flattened lines of a batch of transcripts, with their marker lengths and observations."""

    texts: list[str]
    marker_ends: list[int]
    observations: np.ndarray
    bounds: np.ndarray


def _identify_speakers(markers: list[tuple[int, str]]) -> dict[tuple[int, str], str]:
    """Map the (style, name) markers of a transcript's participants to observation labels.

    Assumes one marker style per transcript: that of the first known role name, falling back to the
    first marker. Each role uses its first matching name, and the most frequent unknown names fill
    the unassigned roles.
    """
    style = next(
        (style for style, name in markers if name in _ROLE_BY_NAME), markers[0][0]
    )
    counts = Counter(marker for marker in markers if marker[0] == style)
    assigned = {
        _ROLE_BY_NAME[name]: (style, name)
        for _, name in reversed(counts)
        if name in _ROLE_BY_NAME
    }
    unknown = [
        marker for marker, _ in counts.most_common() if marker[1] not in _ROLE_BY_NAME
    ]
    placeholders = [
        label for role, label in _ROLE_PLACEHOLDERS.items() if role not in assigned
    ]
    assigned |= zip(
        placeholders, sorted(unknown[: len(placeholders)], key=markers.index)
    )
    return {marker: observation for observation, marker in assigned.items()}


def _line_contexts(lines: list[str]) -> list[str]:
    """Label each line by its preceding context. Unclosed code fences are ignored."""
    prev_chars = [line.rstrip()[-1:] for line in ["", *lines[:-1]]]
    contexts = [
        {"": "after_gap", ":": "after_colon"}.get(char, "after_text")
        for char in prev_chars
    ]
    fences = [i for i, line in enumerate(lines) if line.count("```") % 2]
    for opening, closing in zip(fences[::2], fences[1::2]):
        contexts[opening + 1 : closing + 1] = ["in_code"] * (closing - opening)
    return contexts


def _classify_line_shape(content: str) -> str:
    content = content.strip()
    if content.endswith("?"):
        return "question"
    return "long" if len(content) > 80 else "short" if content else "blank"


def parse_lines(texts: pa.Array) -> TranscriptLines:
    all_lines, marker_ends, observations, sizes = [], [], [], []
    for data in texts.to_pylist():
        text = data.decode(errors="replace").strip()
        lines = re.split(r"\r\n?|\n", text) if text else []
        matches = [_MARKER_PATTERN.match(line) for line in lines]
        markers = [m and (m.lastindex, m[m.lastindex].lower()) for m in matches]
        contexts = _line_contexts(lines)
        candidates = [
            marker
            for marker, context in zip(markers, contexts)
            if marker and context != "in_code"
        ]
        speakers = {
            None: "unmarked",
            **(_identify_speakers(candidates) if candidates else {}),
        }
        for line, match, marker, context in zip(lines, matches, markers, contexts):
            marker_ends.append(match.end() if match else 0)
            shape = _classify_line_shape(line[marker_ends[-1] :])
            observations += (speakers.get(marker, "stray_marker"), context, shape)
        all_lines += lines
        sizes.append(len(lines))
    encoded = np.array([_OBSERVATIONS[name] for name in observations], np.intp)
    return TranscriptLines(
        all_lines,
        marker_ends,
        encoded.reshape(-1, len(_SEED_FEATURES)),
        segment_bounds(sizes),
    )


def viterbi(
    start: np.ndarray,
    transitions: np.ndarray,
    emissions: np.ndarray,
    bounds: np.ndarray,
) -> np.ndarray:
    """Decode the most likely state path of each sequence from log-probabilities.

    Each step is vectorised across all sequences. Ties resolve to the lowest state index.
    """
    lengths = np.diff(bounds)
    order = np.argsort(-lengths, kind="stable")
    offsets = bounds[order]
    n_active = np.searchsorted(-lengths[order], -np.arange(lengths.max(initial=0)))
    scores = emissions.copy()
    scores[bounds[:-1][lengths > 0]] += start
    backpointers = np.zeros(emissions.shape, np.int8)
    for step in range(1, len(n_active)):
        rows = offsets[: n_active[step]] + step
        path_scores = scores[rows - 1, :, None] + transitions
        backpointers[rows] = path_scores.argmax(axis=1)
        scores[rows] += path_scores.max(axis=1)
    states = scores.argmax(axis=1)
    for step in reversed(range(1, len(n_active))):
        rows = offsets[: n_active[step]] + step
        states[rows - 1] = backpointers[rows, states[rows]]
    return states


@dataclass(frozen=True)
class TranscriptModel:
    """An HMM parameterised by its start, transition and emission counts."""

    counts: np.ndarray

    def states(self, lines: TranscriptLines) -> np.ndarray:
        transitions, emission_counts = np.split(self.counts, [_FIRST_OBSERVATION])
        feature_counts = np.split(
            emission_counts,
            np.cumsum([len(feature) for feature in _SEED_FEATURES[:-1]]),
        )
        with np.errstate(divide="ignore"):
            transitions = np.log(transitions / transitions.sum(axis=1, keepdims=True))
            emissions = np.log(
                np.vstack([counts / counts.sum(axis=0) for counts in feature_counts])
            )
        return viterbi(
            transitions[0],
            transitions[1:],
            emissions[lines.observations].sum(axis=1),
            lines.bounds,
        )

    def recount(self, batches: Batches) -> np.ndarray:
        """Count starts, transitions and emissions along the Viterbi paths of one partition."""
        counts = np.zeros(self.counts.shape, np.int64)
        for texts in (shard for batch in batches for shard in shards(batch.column(0))):
            lines = parse_lines(texts)
            states = self.states(lines)
            transition_rows = np.roll(states, 1) + 1
            transition_rows[lines.bounds[lines.bounds < len(states)]] = 0
            np.add.at(counts, (transition_rows, states), 1)
            np.add.at(
                counts, (_FIRST_OBSERVATION + lines.observations, states[:, None]), 1
            )
        return counts

    def turns(self, texts: pa.Array) -> pa.Array:
        lines = parse_lines(texts)
        states = self.states(lines)
        is_turn_start = states < len(ROLES)
        turn_bounds = np.union1d(np.flatnonzero(is_turn_start), lines.bounds)
        roles, contents = [], []
        for start, end in pairwise(turn_bounds):
            content = "\n".join(lines.texts[start:end])
            content = content[lines.marker_ends[start] if is_turn_start[start] else 0 :]
            contents.append(content.strip().removesuffix(TURN_END).rstrip())
            roles.append(ROLES[states[start] % len(ROLES)])
        turns = records(
            role=pa.array(roles, pa.string()), text=pa.array(contents, pa.string())
        )
        return lists(turns, np.searchsorted(turn_bounds, lines.bounds))


SEED_MODEL = TranscriptModel(_SEED_COUNTS)


def fit_transcript_model(
    transcripts: DataFrame, iterations: int = 2
) -> TranscriptModel:
    """Adapt the seed model to a corpus with unsupervised Viterbi training on the ``text`` column.

    The seed counts keep 10% of the weight, so formats absent from this corpus can still be parsed.
    """
    model = SEED_MODEL
    texts = transcripts.select(as_bytes())
    for _ in range(iterations):
        counts = sum_over_partitions(texts, model.recount, _SEED_COUNTS.size, np.int64)
        seed_weight = 1 + counts.sum() / _SEED_COUNTS.sum() / 9
        model = TranscriptModel(
            counts.reshape(_SEED_COUNTS.shape) + seed_weight * _SEED_COUNTS
        )
    return model


def render_turns(turns: Column) -> Column:
    """Render turns as ChatML, escaping embedded control tokens to prevent turn injection."""

    def render_turn(turn: Column) -> Column:
        content = regexp_replace(turn["text"], r"<(?=\|im_(start|end)\|>)", "< ")
        return format_string(f"{TURN_START}%s\n%s{TURN_END}\n", turn["role"], content)

    return array_join(transform(turns, render_turn), "")


def format_chats(
    transcripts: DataFrame, model: TranscriptModel = SEED_MODEL
) -> DataFrame:
    """Parse ``text`` and add ``turns`` (``role``, ``text``) and their ChatML form, ``rendered``.

    Only markers and the whitespace around each turn are stripped. Text before the first marker
    becomes its own turn, with a role inferred from what follows. Null or blank transcripts have no
    turns. Each transcript is decoded whole regardless of length, with no shuffle. Ties between
    roles resolve in ``ROLES`` order. All rows are kept, including duplicates, and empty input gives
    empty output. Existing ``turns`` and ``rendered`` columns are overwritten.
    """
    turns = map_text_shards(model.turns, "array<struct<role: string, text: string>>")
    parsed = with_struct_fields(transcripts, struct(turns.alias("turns")))
    return parsed.withColumn("rendered", render_turns(col("turns")))
