"""Format conversations as training text with turn markers, escaped content and a loss mask.

A template defines a finite-state machine whose state is the previous turn's role. Each turn is
a transition, which is validated against the template and emits that turn's segments.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cabstand.llm.corpus import prepare_join_side, text_or_empty

START_STATE = "(start)"
UNKNOWN = "(unknown)"

_ROLE_PLACEHOLDER = "{role}"
_ESCAPE_CHAR = "\\"
# Sort in blocks of 2^6 turn numbers to distribute long conversations across tasks.
_BLOCK_BITS = 6


@dataclass(frozen=True)
class TurnFormat:
    """A turn's header and footer, and whether its text and footer contribute to the loss."""

    header: str
    footer: str
    learn_text: bool = False
    learn_footer: bool = False


@dataclass(frozen=True)
class ChatTemplate:
    """Formatting rules and valid turn orders for conversations.

    ``transitions`` maps ``START_STATE`` and each role to the allowed next roles, and ``accepting``
    lists the allowed final roles. ``other`` is the fallback for roles missing from ``turns``; its
    header has a ``{role}`` placeholder. Any ``control_strings`` in a turn's text are escaped.
    """

    opening: str
    turns: Mapping[str, TurnFormat]
    other: TurnFormat
    transitions: Mapping[str, tuple[str, ...]]
    accepting: tuple[str, ...]
    control_strings: tuple[str, ...]

    def __post_init__(self) -> None:
        if any(
            len(control) < 2 or _ESCAPE_CHAR in control
            for control in self.control_strings
        ):
            raise ValueError(
                "a control string needs two or more characters and no backslash"
            )
        if self.other.header.count(_ROLE_PLACEHOLDER) != 1:
            raise ValueError(
                f"the header for other roles must contain {_ROLE_PLACEHOLDER} once"
            )
        markers = [*self.other.header.split(_ROLE_PLACEHOLDER), self.other.footer]
        markers += [
            part for turn in self.turns.values() for part in (turn.header, turn.footer)
        ]
        for marker in markers:
            if not any(control in marker for control in self.control_strings):
                raise ValueError(
                    f"a text could imitate {marker!r}: it has no control string"
                )


DEFAULT_TEMPLATE = ChatTemplate(
    opening="<s>",
    turns={
        "system": TurnFormat("<<SYS>>", "<</SYS>>"),
        "user": TurnFormat("[INST]", "[/INST]"),
        "assistant": TurnFormat("[REPLY]", "</s>", learn_text=True),
        "tool": TurnFormat("[TOOL]", "[/TOOL]"),
    },
    other=TurnFormat("[ROLE]{role}[TEXT]", "[/ROLE]"),
    transitions={
        START_STATE: ("system", "user"),
        "system": ("user",),
        "user": ("assistant",),
        "assistant": ("user", "tool"),
        "tool": ("assistant", "tool"),
    },
    accepting=("assistant",),
    control_strings=(
        *("<s>", "</s>", "<<SYS>>", "<</SYS>>", "[INST]", "[/INST]", "[REPLY]"),
        *("[TOOL]", "[/TOOL]", "[ROLE]", "[TEXT]", "[/ROLE]"),
    ),
)


def _build_alternation_pattern(texts: Iterable[str]) -> str:
    return "|".join(
        map(re.escape, sorted(set(texts), key=lambda text: (-len(text), text)))
    )


def escape(text: Column, template: ChatTemplate = DEFAULT_TEMPLATE) -> Column:
    """Double each backslash and insert one after the first character of each control string."""
    return F.regexp_replace(
        text,
        rf"(?s)(?=\\|{_build_alternation_pattern(template.control_strings)}).",
        r"$0\\",
    )


def unescape(text: Column) -> Column:
    """Reverse the escaping applied by :func:`escape`."""
    return F.regexp_replace(text, r"(?s)\\(.)", "$1")


def _get_block_boundary_states(df: DataFrame) -> DataFrame:
    """Return the entry state, offset and continuation flag per block of split conversations."""
    size = F.col("size")
    conv_window = Window.partitionBy("block.conv_id").orderBy("block")
    last_turn = F.max(F.struct("turn", "role", "next_state"))
    return (
        df.groupBy("block")
        .agg(F.count("*").alias("size"), last_turn.alias("last"))
        .select(
            "block",
            F.lag("last.next_state").over(conv_window).alias("entry_state"),
            (F.sum(size).over(conv_window) - size).alias("earlier"),
            F.lead(size).over(conv_window).isNotNull().alias("continues"),
        )
        .filter((F.col("earlier") > 0) | F.col("continues"))
    )


def _with_states(turns_df: DataFrame, template: ChatTemplate) -> DataFrame:
    """Add each turn's ``position``, preceding ``state`` and ``is_last`` flag."""
    turn = F.col("turn").cast("bigint")
    role = F.col("role")
    block_key = F.struct(
        "conv_id",
        turn.isNull().alias("unnumbered"),
        F.shiftright(turn, _BLOCK_BITS).alias("part"),
    )
    keyed_df = turns_df.select(
        block_key.alias("block"),
        turn,
        F.coalesce(role.cast("string"), F.lit("")).alias("role"),
        text_or_empty().alias("text"),
    ).withColumn(
        "next_state", F.when(role.isin(*template.turns), role).otherwise(UNKNOWN)
    )
    block_window = Window.partitionBy("block", "split").orderBy("turn", "role", "text")
    state = F.coalesce(
        F.lag("next_state").over(block_window), "entry_state", F.lit(START_STATE)
    )
    position = F.coalesce("earlier", F.lit(0)) + F.row_number().over(block_window) - 1
    is_block_end = F.lead("next_state").over(block_window).isNull()
    return (
        keyed_df.join(
            prepare_join_side(_get_block_boundary_states(keyed_df))[0], "block", "left"
        )
        .withColumn("split", F.col("earlier").isNotNull())
        .select(
            *("block.conv_id", "block", "split", "role", "text"),
            position.alias("position"),
            state.alias("state"),
            (is_block_end & ~F.col("continues").eqNullSafe(True)).alias("is_last"),
        )
    )


def _make_segment(text: Column, loss: bool = False) -> Column:
    return F.struct(text.alias("text"), F.lit(loss).alias("loss"))


def format_turns(
    turns_df: DataFrame, template: ChatTemplate = DEFAULT_TEMPLATE
) -> DataFrame:
    """Format each turn (``conv_id``, ``turn``, ``role``, ``text``) and validate its transition.

    Returns the turn's ``position`` in the conversation, its preceding ``state``, whether the
    template allows it (``in_order``), whether it ``completes`` the conversation, and its
    ``segments``, each a ``text`` with a ``loss`` flag. Turns are sorted per ``block`` of 64 turn
    numbers, and ``split`` marks conversations that span multiple blocks.

    Out-of-order turns are flagged but still formatted. A null text or role becomes an empty
    string, and texts are never truncated. A turn with an unknown role is out of order, as is the
    next turn. Null turn numbers sort last; ties, including duplicate rows, are kept and ordered by
    role and text. Null ids form one conversation. Other columns are ignored. Empty input returns
    an empty DataFrame.
    """
    role, state = F.col("role"), F.col("state")

    def build_segments(fmt: TurnFormat, header: Column) -> Column:
        return F.array(
            _make_segment(header),
            _make_segment(F.col("text"), fmt.learn_text),
            _make_segment(F.lit(fmt.footer), fmt.learn_footer),
        )

    prefix, suffix = template.other.header.split(_ROLE_PLACEHOLDER)
    body = F.coalesce(
        *(
            F.when(role == name, build_segments(fmt, F.lit(fmt.header)))
            for name, fmt in template.turns.items()
        ),
        build_segments(
            template.other,
            F.concat(F.lit(prefix), escape(role, template), F.lit(suffix)),
        ),
    )
    opening = F.when(
        state == START_STATE, F.array(_make_segment(F.lit(template.opening)))
    )
    allowed = (
        F.when(state == src, role.isin(*dst))
        for src, dst in template.transitions.items()
    )
    return (
        _with_states(turns_df, template)
        .withColumn("text", escape(F.col("text"), template))
        .select(
            "conv_id",
            "position",
            role,
            state,
            F.coalesce(*allowed, F.lit(False)).alias("in_order"),
            (F.col("is_last") & role.isin(*template.accepting)).alias("completes"),
            F.concat(opening.otherwise(F.array()), body).alias("segments"),
            "block",
            "split",
        )
    )


def assemble_examples(
    formatted_df: DataFrame, turns_per_example: int | None = None
) -> DataFrame:
    """Aggregate the output of :func:`format_turns` into examples with ``segments`` and ``text``.

    Each row holds a whole conversation, or one numbered ``part`` if ``turns_per_example`` is set.
    ``in_order`` and ``complete`` indicate whether the example is valid for training.
    Only split conversations need another shuffle; the rest reuse their existing partitioning.
    """
    part = (
        F.floor(F.col("position") / turns_per_example)
        if turns_per_example
        else F.lit(0)
    )
    sorted_turns = F.sort_array(F.collect_list(F.struct("position", "segments")))

    def aggregate_turns(df: DataFrame, *keys: str) -> DataFrame:
        grouped = df.groupBy(*keys, "conv_id", part.cast("bigint").alias("part"))
        return grouped.agg(
            F.flatten(sorted_turns["segments"]).alias("segments"),
            F.bool_and("in_order").alias("in_order"),
            F.bool_or("completes").alias("complete"),
        ).drop(*keys)

    unsplit_df = aggregate_turns(formatted_df.filter(~F.col("split")), "block", "split")
    split_df = aggregate_turns(formatted_df.filter("split"))
    return unsplit_df.union(split_df).withColumn(
        "text", F.array_join("segments.text", "")
    )


def parse_turns(text: Column, template: ChatTemplate = DEFAULT_TEMPLATE) -> Column:
    """Parse formatted text back into each turn's ``role`` and original ``text``."""
    prefix, suffix = template.other.header.split(_ROLE_PLACEHOLDER)
    headers = _build_alternation_pattern(fmt.header for fmt in template.turns.values())
    footers = _build_alternation_pattern(
        fmt.footer for fmt in (*template.turns.values(), template.other)
    )
    fallback_header = f"{re.escape(prefix)}.*?{re.escape(suffix)}"
    pattern = F.lit(f"(?s)({headers}|{fallback_header})(.*?)(?:{footers})")

    def parse_turn(header: Column, content: Column) -> Column:
        known_roles = (
            F.when(header == fmt.header, name) for name, fmt in template.turns.items()
        )
        name = F.substring(
            header, len(prefix) + 1, F.length(header) - len(prefix + suffix)
        )
        role = F.coalesce(*known_roles, unescape(name))
        return F.struct(role.alias("role"), unescape(content).alias("text"))

    return F.zip_with(
        *(F.regexp_extract_all(text, pattern, group) for group in (1, 2)), parse_turn
    )
