"""Format chat turns as training text with a loss mask, and parse it back, using only built-ins.

Roles and texts are escaped by doubling each backslash and inserting a backslash after the first
character of each control string. Content therefore cannot open or close a turn, and unescaping
restores it exactly.
"""

import re
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


@dataclass(frozen=True)
class ChatTemplate:
    """The control strings that delimit a conversation and its turns.

    ``begin`` starts a conversation, and ``marks`` maps each known role to its opening and closing
    tags. The three ``other`` strings delimit the name and text of any other role. The first
    character of a control string must not appear at a later position in any control string.
    """

    begin: str
    marks: Mapping[str, tuple[str, str]]
    other: tuple[str, str, str]
    trained_role: str = "assistant"

    def __post_init__(self) -> None:
        first_chars = {control[:1] for control in self.controls} | {"\\"}
        if any(
            len(control) < 2 or first_chars & set(control[1:])
            for control in self.controls
        ):
            raise ValueError(f"these control strings could overlap: {self.controls}")

    @property
    def controls(self) -> list[str]:
        """All control strings."""
        return [
            self.begin,
            *(tag for pair in self.marks.values() for tag in pair),
            *self.other,
        ]

    def escape(self, text: Column) -> Column:
        """Escape backslashes and control strings in ``text``."""
        patterns = (
            f"{re.escape(tag[0])}(?={re.escape(tag[1:])})" for tag in self.controls
        )
        may_need_escaping = F.lit(False)
        for first_char in {tag[0] for tag in self.controls} | {"\\"}:
            may_need_escaping |= text.contains(first_char)
        escaped = F.regexp_replace(text, "|".join([r"\\", *patterns]), r"$0\\")
        return F.when(may_need_escaping, escaped).otherwise(text)

    def unescape(self, text: Column) -> Column:
        """Restore the original text from the output of ``escape``."""
        unescaped = F.regexp_replace(text, r"(?s)\\(.)", "$1")
        return F.when(text.contains("\\"), unescaped).otherwise(text)


INSTRUCT_TEMPLATE = ChatTemplate(
    begin="<s>",
    marks={
        "system": ("[SYS]", "[/SYS]"),
        "user": ("[INST]", "[/INST]"),
        "assistant": ("[OUT]", "</s>"),
    },
    other=("[ROLE]", "[SAYS]", "[/ROLE]"),
)


def format_conversations(
    turns: DataFrame,
    template: ChatTemplate = INSTRUCT_TEMPLATE,
    turns_per_part: int | None = None,
) -> DataFrame:
    """Return ``conv_id``, ``part``, ``formatted`` text and ``loss_spans`` for each conversation.

    ``turns`` must be in canonical form. Each span has ``start`` and ``end`` offsets in code points,
    and the spans cover exactly the texts of the trained role. Turns are ordered by turn number
    (nulls last), then by role and text. Duplicate turns, empty texts and very long texts are all
    kept. Turns with a null conversation id form one conversation. Empty input gives empty output.

    Each conversation is aggregated into one row, so it must fit in a single task. If it might not,
    set ``turns_per_part`` to emit one row per range of that many turn numbers.
    """
    part = (
        F.floor(F.col("turn") / turns_per_part)
        if turns_per_part
        else F.lit(0).cast("long")
    )
    role = F.col("role")
    prefix, separator, suffix = template.other
    opening = F.concat(F.lit(prefix), template.escape(role), F.lit(separator))
    closing = F.lit(suffix)
    for role_name, (open_tag, close_tag) in template.marks.items():
        opening = F.when(role == role_name, open_tag).otherwise(opening)
        closing = F.when(role == role_name, close_tag).otherwise(closing)

    tagged_turns = turns.select(
        "conv_id",
        part.alias("part"),
        "turn",
        "role",
        opening.alias("opening"),
        template.escape(F.col("text")).alias("body"),
        closing.alias("closing"),
    )
    running_window = (
        Window.partitionBy("conv_id", "part")
        .orderBy(F.asc_nulls_last("turn"), "role", "body")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    turn_length = F.length("opening") + F.length("body") + F.length("closing")
    body_end = (
        len(template.begin)
        + F.sum(turn_length).over(running_window)
        - F.length("closing")
    )
    rendered = F.struct("end", F.concat("opening", "body", "closing").alias("text"))
    span = F.struct((F.col("end") - F.length("body")).alias("start"), "end")
    texts = F.sort_array(F.collect_list(rendered))["text"]
    spans = F.sort_array(F.collect_list(F.when(role == template.trained_role, span)))
    formatted = F.concat_ws("", F.lit(template.begin), texts)
    conversations = tagged_turns.withColumn("end", body_end).groupBy("conv_id", "part")
    return conversations.agg(formatted.alias("formatted"), spans.alias("loss_spans"))


def parse_turns(
    formatted: Column, template: ChatTemplate = INSTRUCT_TEMPLATE
) -> Column:
    """Parse a formatted conversation back into an array of ``role`` and ``text`` structs."""
    prefix, separator, suffix = template.other

    def strip_tags(turn: Column, open_tag: str, close_tag: str) -> Column:
        return F.substr(
            turn, F.lit(len(open_tag) + 1), F.length(turn) - len(open_tag + close_tag)
        )

    def parse_turn(turn: Column) -> Column:
        fields = F.split(strip_tags(turn, prefix, suffix), re.escape(separator))
        for role, (open_tag, close_tag) in template.marks.items():
            parsed = F.array(
                template.escape(F.lit(role)), strip_tags(turn, open_tag, close_tag)
            )
            fields = F.when(turn.startswith(open_tag), parsed).otherwise(fields)
        return fields

    def unescape_turn(fields: Column) -> Column:
        return F.struct(
            template.unescape(fields[0]).alias("role"),
            template.unescape(fields[1]).alias("text"),
        )

    open_tags = [prefix, *(open_tag for open_tag, _ in template.marks.values())]
    segments = F.split(formatted, f"(?={'|'.join(map(re.escape, open_tags))})")
    return F.transform(
        F.transform(F.filter(segments, lambda _, i: i > 0), parse_turn), unescape_turn
    )


def extract_loss_text(
    formatted: Column, spans: Column, template: ChatTemplate = INSTRUCT_TEMPLATE
) -> Column:
    """Return all text covered by the loss mask, unescaped and concatenated."""

    # UTF-32 is fixed-width, so each span can be sliced without scanning the preceding text. Prepend
    # a byte order mark so the decoder cannot mistake the span's first character for one.
    def extract_spans(utf32: Column) -> Column:
        def decode_span(span: Column) -> Column:
            start, end = (4 * span[field].cast("int") for field in ("start", "end"))
            encoded = F.concat(
                F.lit(b"\x00\x00\xfe\xff"), F.substr(utf32, start + 1, end - start)
            )
            return F.decode(encoded, "UTF-32")

        return F.transform(
            F.transform(spans, decode_span), lambda escaped: template.unescape(escaped)
        )

    return F.concat_ws(
        "",
        F.flatten(F.transform(F.array(F.encode(formatted, "UTF-32")), extract_spans)),
    )
