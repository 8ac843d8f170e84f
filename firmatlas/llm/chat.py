"""Format chat turns as training text with a loss mask, using only DataFrame expressions."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_sort,
    arrays_zip,
    asc_nulls_last,
    bool_and,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    floor,
    lag,
    lead,
    length,
    lit,
    posexplode,
    regexp_extract_all,
    regexp_replace,
    row_number,
    sha2,
    size,
    struct,
    transform,
    when,
)

START_STATE = None
"""The state of a conversation before its first turn."""


@dataclass(frozen=True)
class Role:
    """A role's turn markers, allowed previous states and loss mask settings."""

    opening: str
    closing: str
    follows: tuple[str | None, ...]
    learn: bool = False
    learn_closing: bool = False
    may_end: bool = False


def _quote_regex(text: str) -> str:
    return rf"\Q{text}\E"


def _lookup(key: Column, mapping: Mapping[str, object]) -> Column:
    return coalesce(*(when(key == name, lit(value)) for name, value in mapping.items()))


@dataclass(frozen=True)
class ChatTemplate:
    """Per-role markers and a turn-order state machine whose state is the previous turn's role.

    For a role not defined in the template, the role name is written between the first two
    ``other`` markers, and the third closes its text.
    """

    roles: Mapping[str, Role]
    other: tuple[str, str, str] = ("[ROLE]", "[/ROLE]", "[/TURN]")

    def __post_init__(self) -> None:
        """Validate that markers cannot overlap, which is required for escaping to be reversible."""
        first_chars = {marker[:1] for marker in self.markers}
        openings = [role.opening for role in self.roles.values()]
        for marker in self.markers:
            if len(marker) < 2 or "\\" in marker or first_chars & set(marker[1:]):
                raise ValueError(
                    f"{marker!r} is too short, or holds a backslash or a marker's first character"
                )
            if any(
                other != marker and other.startswith(marker) for other in self.markers
            ):
                raise ValueError(f"{marker!r} is the start of another marker")
        if not openings or len({*openings, self.other[0]}) <= len(openings):
            raise ValueError("a template needs roles, each with an opening of its own")

    @property
    def markers(self) -> list[str]:
        return sorted(
            {
                *self.other,
                *(
                    marker
                    for role in self.roles.values()
                    for marker in (role.opening, role.closing)
                ),
            }
        )

    @property
    def _lead(self) -> str:
        """Regex for a marker's first character when followed by optional backslashes and the rest of the marker."""
        alternatives = (
            rf"{_quote_regex(marker[0])}(?=\\*+{_quote_regex(marker[1:])})"
            for marker in self.markers
        )
        return f"({'|'.join(alternatives)})"

    def escape(self, text: Column) -> Column:
        """Escape markers only: ``</s>`` becomes ``<\\/s>``, and an already escaped marker gains another backslash."""
        return regexp_replace(text, self._lead, r"$1\\")

    def unescape(self, text: Column) -> Column:
        return regexp_replace(text, self._lead + r"\\", "$1")

    def allows(self, state: Column, role: Column, is_last: Column) -> Column:
        """Return whether the transition is valid and, for the last turn, ends in an accepting state."""
        allowed = lit(False)
        for name, spec in self.roles.items():
            for prev_state in spec.follows:
                allowed |= (
                    (role == name)
                    & state.eqNullSafe(lit(prev_state))
                    & (~is_last | spec.may_end)
                )
        return allowed

    def segments(self, role: Column, text: Column) -> Column:
        """Return a turn's opening marker, text and closing marker as an array of (``text``, ``loss``) structs."""

        def get_role_attr(name: str, default: Column) -> Column:
            return coalesce(
                _lookup(
                    role, {key: getattr(spec, name) for key, spec in self.roles.items()}
                ),
                default,
            )

        fallback_opening = concat(
            lit(self.other[0]), self.escape(role), lit(self.other[1])
        )
        parts = [
            (get_role_attr("opening", fallback_opening), lit(False)),
            (self.escape(text), get_role_attr("learn", lit(False))),
            (
                get_role_attr("closing", lit(self.other[2])),
                get_role_attr("learn_closing", lit(False)),
            ),
        ]
        return array(
            *(struct(part.alias("text"), loss.alias("loss")) for part, loss in parts)
        )

    def parse(self, formatted: Column) -> Column:
        """Parse a formatted conversation back into an array of (``role``, ``text``) structs."""
        openings = "|".join(_quote_regex(role.opening) for role in self.roles.values())
        closings = "|".join(
            map(
                _quote_regex,
                {self.other[2], *(role.closing for role in self.roles.values())},
            )
        )
        fallback_opening = (
            f"{_quote_regex(self.other[0])}(.*?){_quote_regex(self.other[1])}"
        )
        pattern = lit(f"(?s)(?:({openings})|{fallback_opening})(.*?)(?:{closings})")
        groups = enumerate(("opening", "name", "text"), 1)
        matches = arrays_zip(
            *(
                regexp_extract_all(formatted, pattern, index).alias(name)
                for index, name in groups
            )
        )
        role_by_opening = {role.opening: name for name, role in self.roles.items()}
        return transform(
            matches,
            lambda turn: struct(
                coalesce(
                    _lookup(turn["opening"], role_by_opening),
                    self.unescape(turn["name"]),
                ).alias("role"),
                self.unescape(turn["text"]).alias("text"),
            ),
        )


INSTRUCT_TEMPLATE = ChatTemplate(
    {
        "system": Role("[SYSTEM]", "[/SYSTEM]", follows=(START_STATE,)),
        "user": Role("[INST]", "[/INST]", follows=(START_STATE, "system", "assistant")),
        "assistant": Role(
            "<s>", "</s>", follows=("user", "tool"), learn=True, may_end=True
        ),
        "tool": Role("[TOOL]", "[/TOOL]", follows=("assistant", "tool")),
    }
)


def _add_turn_positions(df: DataFrame) -> DataFrame:
    """Add each turn's ``position``, previous ``state`` and ``is_last`` flag, using one shuffle on ``conv_id``."""
    turn_window = Window.partitionBy("conv_id").orderBy(
        asc_nulls_last("turn"), "role", "text"
    )
    return df.withColumns(
        {
            "position": row_number().over(turn_window).cast("long") - 1,
            "state": lag("role").over(turn_window),
            "is_last": lead("role").over(turn_window).isNull(),
        }
    )


def _add_turn_positions_blockwise(df: DataFrame, block_turns: int) -> DataFrame:
    """Like ``_add_turn_positions``, but without shuffling a whole conversation into one partition."""
    df = df.withColumn(
        "block", coalesce(floor(col("turn") / block_turns), lit(2**63 - 1))
    )
    block_window = Window.partitionBy("conv_id").orderBy("block")
    summary_df = df.groupBy("conv_id", "block").agg(
        count("*").alias("turns"),
        F.max(struct("turn", "role"))["role"].alias("exit_state"),
    )
    summary_df = summary_df.select(
        "conv_id",
        "block",
        "turns",
        (F.sum("turns").over(block_window) - col("turns")).alias("before"),
        lag("exit_state").over(block_window).alias("entry_state"),
        lead("block").over(block_window).isNull().alias("last_block"),
    )

    turn_window = Window.partitionBy("conv_id", "block").orderBy("turn", "role", "text")
    df = df.join(summary_df, ["conv_id", "block"]).withColumns(
        {
            "number": row_number().over(turn_window),
            "previous": lag("role").over(turn_window),
        }
    )
    return df.withColumns(
        {
            "position": col("before") + col("number") - 1,
            "state": coalesce("previous", "entry_state"),
            "is_last": col("last_block") & (col("number") == col("turns")),
        }
    )


def format_chats(
    turns_df: DataFrame,
    template: ChatTemplate = INSTRUCT_TEMPLATE,
    block_turns: int | None = 256,
) -> DataFrame:
    """Explode each row of ``conv_id``, ``turn``, ``role`` and ``text`` into three text segments.

    Returns ``conv_id``, ``position`` (0-based turn index), ``segment`` (0-based index within the
    conversation), ``role``, ``text``, ``loss`` and ``in_order``. ``in_order`` is false where the
    template's state machine rejects the turn; such turns are flagged but still formatted.

    No task has to hold a whole conversation. Turns are sorted in blocks of ``block_turns`` turn
    numbers, and each block's start offset and entry state come from one summary row per preceding
    block. Pass ``None`` only if ``render_chats`` follows, since it groups by conversation
    anyway: the output is the same, and the two steps then share one shuffle.

    A null text or role is treated as an empty string. Null turn numbers sort last, and ties are
    broken by role, then text. Duplicate rows count as separate turns. Texts are never truncated,
    other columns are ignored, and empty input gives empty output.
    """
    role, text = (
        coalesce(col(name).cast("string"), lit("")).alias(name)
        for name in ("role", "text")
    )
    df = turns_df.filter("conv_id IS NOT NULL").select("conv_id", "turn", role, text)
    df = (
        _add_turn_positions(df)
        if block_turns is None
        else _add_turn_positions_blockwise(df, block_turns)
    )
    df = df.select(
        "conv_id",
        "position",
        "role",
        template.allows(col("state"), col("role"), col("is_last")).alias("in_order"),
        posexplode(template.segments(col("role"), col("text"))).alias(
            "part", "content"
        ),
    )
    return df.selectExpr(
        "conv_id",
        "position",
        "3 * position + part AS segment",
        "role",
        "content.text",
        "content.loss",
        "in_order",
    )


def render_chats(segments_df: DataFrame) -> DataFrame:
    """Aggregate segments into one row per conversation.

    Returns ``conv_id``, ``formatted``, ``learned`` (the texts included in the loss) and ``valid``.
    Each conversation must fit in a task's memory. If one might not, tokenize the segments instead.
    """
    parts = array_sort(collect_list(struct("segment", "text", "loss")))
    chats_df = segments_df.groupBy("conv_id").agg(
        parts.alias("parts"), bool_and("in_order").alias("valid")
    )
    loss_texts = F.filter("parts", lambda part: part["loss"])["text"]
    return chats_df.select(
        "conv_id",
        array_join("parts.text", "").alias("formatted"),
        loss_texts.alias("learned"),
        "valid",
    )


def compute_chat_digests(
    turns_df: DataFrame, template: ChatTemplate = INSTRUCT_TEMPLATE
) -> DataFrame:
    """Audit the formatting by parsing each formatted conversation back and computing counts and digests."""
    chats_df = render_chats(format_chats(turns_df, template, block_turns=None)).select(
        "*",
        template.parse(col("formatted")).alias("turns"),
        array_join(
            transform("learned", lambda text: template.unescape(text)), ""
        ).alias("loss_text"),
    )
    lines = transform(
        "turns", lambda turn: concat(turn["role"], lit("\n"), turn["text"], lit("\n"))
    )
    return chats_df.select(
        "conv_id",
        size("turns").cast("long").alias("n_turns"),
        sha2(array_join(lines, ""), 256).alias("turns_sha256"),
        length("loss_text").cast("long").alias("loss_chars"),
        sha2("loss_text", 256).alias("loss_sha256"),
        length("formatted").cast("long").alias("formatted_chars"),
        "valid",
    )
