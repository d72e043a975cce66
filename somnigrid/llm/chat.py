"""Format conversations for training using only built-in Spark functions.

A template defines the markers around each turn, the roles whose text contributes to the loss, and a finite-state
machine of allowed role transitions. Long conversations are processed in parts, so none has to fit into a single task.
"""

from __future__ import annotations

import re
from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr

from somnigrid.functions.expressions import exprs, identifier, string_literal, strings
from somnigrid.llm.batches import sanitize_text
from somnigrid.operators.blocks import (
    over_all_blocks,
    summarize_blocks,
    over_preceding_blocks,
)
from somnigrid.operators.stack import union_by_name

START = "<start>"
TURNS_PER_BLOCK = 256

_ESCAPE = "\\"


@dataclass(frozen=True)
class ChatTemplate:
    """Turn formatting, loss masking and role transition rules for a conversation.

    A turn is rendered as ``opening``, the role, a newline, the text, ``closing`` and ``separator``.

    The state machine's state is the previous role, or ``START``. ``next_roles`` lists the roles allowed in each state,
    and a conversation must end on one of ``final_roles``. Text from ``learned_roles`` is included in the loss. With
    ``learn_closing``, their closing markers are included too, which trains the model to stop.
    """

    opening: str = "<|im_start|>"
    closing: str = "<|im_end|>"
    separator: str = "\n"
    other_controls: tuple[str, ...] = ("<|endoftext|>",)
    learned_roles: tuple[str, ...] = ("assistant",)
    learn_closing: bool = False
    final_roles: tuple[str, ...] = ("assistant",)
    next_roles: Mapping[str, tuple[str, ...]] = field(
        default_factory=lambda: {
            START: ("system", "user"),
            "system": ("user",),
            "user": ("assistant",),
            "assistant": ("user", "tool"),
            "tool": ("assistant", "tool"),
        }
    )

    def __post_init__(self) -> None:
        for token in self.controls:
            overlaps = any(
                other.startswith(token[offset:])
                for other in self.controls
                for offset in range(1, len(token))
            )
            if (
                overlaps
                or len(token) < 2
                or {_ESCAPE, "\n"} & set(token)
                or token in self.separator
            ):
                raise ValueError(
                    f"{token!r} cannot be told apart from the text around it"
                )

    @property
    def controls(self) -> tuple[str, ...]:
        """The control tokens reserved for the template."""
        return self.opening, self.closing, *self.other_controls

    def escaped(self, text_expr: str) -> str:
        """Return SQL that doubles each backslash and inserts one after the first character of each control token."""
        control_pattern = "|".join(
            f"{re.escape(token[0])}(?={re.escape(token[1:])})"
            for token in self.controls
        )
        return f"regexp_replace({text_expr}, {string_literal(f'{re.escape(_ESCAPE)}|{control_pattern}')}, {string_literal('$0' + 2 * _ESCAPE)})"


def _unescape(text_expr: str) -> str:
    return f"regexp_replace({text_expr}, {string_literal(f'(?s){re.escape(_ESCAPE)}(.)')}, '$1')"


def _is_in(value_expr: str, choices: tuple[str, ...]) -> str:
    return f"{value_expr} IN ({strings(choices)})" if choices else "false"


def _validate_turns(
    turns: DataFrame, template: ChatTemplate, columns: tuple[str, str, str, str]
) -> DataFrame:
    """Number each conversation's turns and validate role transitions, block by block.

    Each block gets a header row that summarizes all earlier turns. It holds their count, and its role is the state
    after the last of them.
    """
    conv_id_column, turn_column, role_column, text_column = columns
    normalized_turns = turns.selectExpr(
        f"{identifier(conv_id_column)} AS conv_id",
        f"{identifier(turn_column)} AS turn",
        f"{sanitize_text(role_column)} AS role",
        f"{sanitize_text(text_column)} AS text",
    ).selectExpr("*", f"coalesce(turn div {TURNS_PER_BLOCK}, {2**63 - 1}L) AS block")
    block_headers = summarize_blocks(
        normalized_turns,
        ["conv_id"],
        ["count(*) AS turns", "max(struct(turn, role)).role AS end_state"],
        [
            f"coalesce(sum(turns) {over_preceding_blocks(['conv_id'])}, 0) AS turns_before",
            f"coalesce(last(end_state) {over_preceding_blocks(['conv_id'])}, {string_literal(START)}) AS role",
            f"sum(turns) {over_all_blocks(['conv_id'])} AS n_turns",
            f"least(turns, {TURNS_PER_BLOCK}) = sum(turns) {over_all_blocks(['conv_id'])} AS is_whole",
        ],
    )
    block_window = (
        "PARTITION BY block, conv_id ORDER BY n_turns NULLS LAST, turn, role, text"
    )
    numbered_turns = (
        union_by_name([normalized_turns, block_headers])
        .selectExpr(
            "conv_id",
            "block",
            f"first(turns_before) OVER ({block_window}) + row_number() OVER ({block_window}) - 2 AS turn_no",
            f"first(n_turns) OVER ({block_window}) AS n_turns",
            f"first(is_whole) OVER ({block_window}) AS is_whole",
            f"lag(role) OVER ({block_window}) AS state",
            f"turn IS NULL OR turn <=> lag(turn) OVER ({block_window}) AS badly_numbered",
            "role",
            "text",
        )
        .filter("text IS NOT NULL")
    )
    known_roles = tuple(
        dict.fromkeys(
            role for allowed in template.next_roles.values() for role in allowed
        )
    )
    transitions = [
        f"state = {string_literal(state)} AND {_is_in('role', allowed)}"
        for state, allowed in template.next_roles.items()
    ]
    problem_expr = f"""CASE
        WHEN NOT {_is_in("role", known_roles)} THEN 'unknown_role'
        WHEN badly_numbered THEN 'bad_turn_number'
        WHEN NOT ({" OR ".join(transitions)}) THEN 'out_of_order'
        WHEN turn_no = n_turns - 1 AND NOT {_is_in("role", template.final_roles)} THEN 'unfinished'
    END"""
    return numbered_turns.selectExpr("*", f"{problem_expr} AS problem")


def build_chat_segments(
    turns: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    columns: tuple[str, str, str, str] = ("conv_id", "turn", "role", "text"),
) -> DataFrame:
    """Return one row per turn segment, with ``segment_no``, ``text``, a ``loss`` flag and the turn's ``problem``.

    ``turn_no`` is the turn's zero-based index among the ``n_turns`` of ``conv_id``, and ``block`` is its bucket of turn
    numbers. ``is_whole`` marks conversations short enough to be assembled as one part. Empty input gives empty output.

    No turns are dropped. Invalid turns are flagged as ``unknown_role``, ``bad_turn_number`` (null or duplicate),
    ``out_of_order`` or ``unfinished``, and validation continues from their role. Turns are ordered by turn number,
    nulls last, with ties broken by role and text. Duplicate rows count as separate turns. A null role or text is
    treated as empty, text is never split or truncated, and all rows with a null ID form one conversation. Other columns
    are ignored.
    """
    loss_expr = _is_in("role", template.learned_roles)
    escaped_role = f"replace({template.escaped('role')}, '\\n', {string_literal(_ESCAPE + chr(10))})"
    segments = [
        (f"concat({string_literal(template.opening)}, {escaped_role}, '\\n')", "false"),
        (template.escaped("text"), loss_expr),
        (
            string_literal(template.closing),
            loss_expr if template.learn_closing else "false",
        ),
        (string_literal(template.separator), "false"),
    ]
    segment_structs = ", ".join(
        f"struct({segment_no} AS segment_no, {text} AS text, {loss} AS loss)"
        for segment_no, (text, loss) in enumerate(segments)
    )
    return _validate_turns(turns, template, columns).selectExpr(
        "conv_id",
        "n_turns",
        "is_whole",
        "block",
        "turn_no",
        f"inline(array({segment_structs}))",
        "problem",
    )


def assemble_conversations(segments: DataFrame) -> DataFrame:
    """Assemble conversation parts, each with ``first_turn``, ``text``, ``loss_spans`` and distinct ``problems``.

    Each part holds a bounded number of turns from one block, so no shuffle is needed. Concatenating the parts in order
    gives the full text; most conversations have a single part, marked ``is_whole``. Each span has a zero-based
    ``start`` and a ``size``, in code points. ``is_whole`` is a grouping key so that a filter on it is pushed down and
    applied before any turn is formatted.
    """
    part_window = "OVER (PARTITION BY block, conv_id, is_whole, part ORDER BY turn_no, segment_no ROWS UNBOUNDED PRECEDING)"
    return (
        segments.selectExpr(
            "*", f"turn_no div {TURNS_PER_BLOCK} AS part", "length(text) AS size"
        )
        .selectExpr("*", f"CAST(sum(size) {part_window} - size AS INT) AS start")
        .groupBy("block", "conv_id", "is_whole", "part")
        .agg(
            *exprs(
                "min(turn_no) AS first_turn",
                "array_join(sort_array(collect_list(struct(start, size, text))).text, '') AS text",
                "sort_array(collect_list(IF(loss, struct(start, size), NULL))) AS loss_spans",
                "sort_array(collect_set(problem)) AS problems",
            )
        )
        .drop("block", "part")
    )


def parse_turns(template: ChatTemplate = ChatTemplate()) -> Column:
    """Parse each turn's ``role`` and ``text`` using only the assembled ``text`` column."""
    escape = re.escape(_ESCAPE)
    turn_pattern = f"(?s){re.escape(template.opening)}((?:[^{escape}\n]++|{escape}.)*+)\n(.*?){re.escape(template.closing)}"
    roles_expr, texts_expr = (
        f"regexp_extract_all(text, {string_literal(turn_pattern)}, {group})"
        for group in (1, 2)
    )
    return expr(
        f"zip_with({roles_expr}, {texts_expr}, (r, t) -> struct({_unescape('r')} AS role, {_unescape('t')} AS text))"
    )


def extract_loss_texts() -> Column:
    """Extract and unescape the substring of the assembled ``text`` for each span in ``loss_spans``."""
    return expr(
        f"transform(loss_spans, span -> {_unescape('substr(text, span.start + 1, span.size)')})"
    )
