r"""Format chat turns as training text with a loss mask, and parse it back, using only Spark expressions.

Consecutive turns with the same role share a block and are delimited by a separator:

    <|im_start|>user
    first text<|im_sep|>second text<|im_end|>

Texts and roles are escaped to prevent marker injection: a backslash is inserted between any `<` and `|`
with only backslashes between them, so `<|` becomes `<\|` and `<\|` becomes `<\\|`. Parsing removes one.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from fleetmart.functions.columns import named
from fleetmart.operators.ordered import (
    lead_value,
    group_and_sort,
    lag_value,
    row_number,
)

START = "<|im_start|>"
SEPARATOR = "<|im_sep|>"
END = "<|im_end|>"
LINE_FEED_IN_ROLE = "<|lf|>"


def format_chats(
    turns: DataFrame,
    loss_roles: Sequence[str] = ("assistant",),
    turns_per_part: int = 512,
) -> DataFrame:
    """Format turns (conv_id, turn, role, text) as training text with a loss mask.

    Returns conv_id, part, is_last, open_role, n_blocks, formatted and loss_spans. `loss_spans` are the
    code-point ranges [start, stop) of `formatted` that contain the texts of `loss_roles`.

    Conversations are split into parts of `turns_per_part` turns, numbered from 0, to bound row and task
    size. No turns are dropped, and `is_last` marks the final part. Concatenating the parts in order gives
    the same text for any part size. A block is counted in the part where it starts. If a part continues
    a block, `open_role` is that block's role, escaped as in its header; otherwise it is null.

    Null roles and texts are treated as empty. Turns are ordered by turn number (nulls last), role and text.
    Duplicates are kept. Rows with a null conv_id form one conversation. Other columns are ignored.
    """
    normalized = turns.selectExpr(
        "conv_id", "turn", "coalesce(role, '') AS role", "coalesce(text, '') AS text"
    )
    ordered = group_and_sort(
        normalized, ["conv_id"], ["turn ASC NULLS LAST", "role", "text"]
    )
    numbered = ordered.add(
        place=row_number(),
        previous_role=lag_value("role"),
        next_role=lead_value("role"),
    ).rows()
    escaped = numbered.withColumn("trained", col("role").isin(*loss_roles)).selectExpr(
        "conv_id",
        f"(place - 1) div {turns_per_part} AS part",
        "next_role",
        rf"""struct(place, replace({_escape("role")}, '\n', '{LINE_FEED_IN_ROLE}') AS role, trained,
                    {_escape("text")} AS text,
                    NOT role <=> previous_role AS opens, NOT role <=> next_role AS closes) AS turn""",
    )
    parts = escaped.groupBy("conv_id", "part").agg(
        *named(
            is_last="bool_or(next_role IS NULL)", turns="sort_array(collect_list(turn))"
        )
    )
    segments_expr = rf"""flatten(transform(turns, turn -> array(
        named_struct('text', if(turn.opens, '{START}' || turn.role || '\n', '{SEPARATOR}'), 'trained', false),
        named_struct('text', turn.text, 'trained', turn.trained),
        named_struct('text', if(turn.closes, '{END}\n', ''), 'trained', false)
    )))"""
    loss_spans_expr = """aggregate(
        pieces,
        named_struct('chars', 0, 'spans', CAST(array() AS array<struct<start: int, stop: int>>)),
        (so_far, piece) -> named_struct(
            'chars', so_far.chars + length(piece.text),
            'spans', if(NOT piece.trained, so_far.spans, array_append(
                so_far.spans, named_struct('start', so_far.chars, 'stop', so_far.chars + length(piece.text))))
        ),
        so_far -> so_far.spans
    )"""
    key_columns = ("conv_id", "part", "is_last")
    segmented = parts.selectExpr(
        *key_columns,
        "if(turns[0].opens, NULL, turns[0].role) AS open_role",
        "size(array_remove(turns.opens, false)) AS n_blocks",
        f"{segments_expr} AS pieces",
    )
    return segmented.selectExpr(
        *key_columns,
        "open_role",
        "n_blocks",
        "array_join(pieces.text, '') AS formatted",
        f"{loss_spans_expr} AS loss_spans",
    )


def parse_chats(chats: DataFrame) -> DataFrame:
    """Parse `format_chats` output, adding each part's original `turns` (role, text) and `loss_text` from its loss spans."""
    with_header_expr = rf"""if(open_role IS NULL, formatted,
                     '{START}' || open_role || '\n' || substring(formatted, {len(SEPARATOR) + 1}))"""
    blocks_expr = rf"regexp_extract_all({with_header_expr}, r'(?s)\Q{START}\E(.*?)(?:\Q{END}\E\n|\z)', 1)"
    role_expr = _unescape(
        rf"replace(substring_index(block, '\n', 1), '{LINE_FEED_IN_ROLE}', '\n')"
    )
    texts_expr = rf"split(substring(block, instr(block, '\n') + 1), r'\Q{SEPARATOR}\E')"
    turns_expr = f"transform({texts_expr}, text -> named_struct('role', {role_expr}, 'text', {_unescape('text')}))"
    span_text_expr = _unescape(
        "substring(formatted, span.start + 1, span.stop - span.start)"
    )
    return chats.withColumns(
        {
            "turns": expr(f"flatten(transform({blocks_expr}, block -> {turns_expr}))"),
            "loss_text": expr(
                f"array_join(transform(loss_spans, span -> {span_text_expr}), '')"
            ),
        }
    )


def _escape(text: str) -> str:
    return rf"regexp_replace({text}, r'<(\\*)\|', r'<\\$1|')"


def _unescape(text: str) -> str:
    return rf"regexp_replace({text}, r'<\\(\\*)\|', '<$1|')"
