"""Render canonical turns as training text with a loss mask, and parse that text back into turns."""

from __future__ import annotations

import re
from collections.abc import Collection, Iterator, Mapping
from dataclasses import dataclass, field
from functools import cached_property

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    collect_list,
    concat,
    count,
    floor,
    isnull,
    length,
    lit,
    replace,
    sort_array,
    struct,
    when,
)

from leadsieve.llm.columns import text_or_empty

TURNS_PER_PART = 256


@dataclass(frozen=True)
class ChatTemplate:
    """The markers that delimit conversation turns.

    Text is escaped by inserting a backslash after the first character of every marker and before
    every backslash. This prevents marker injection, and removing those backslashes reverses it.

    Attributes:
        named: the markers before the role name, between the name and the text, and after the text.
        roles: the prefix and suffix for each role that has dedicated markers.
    """

    named: tuple[str, str, str]
    roles: Mapping[str, tuple[str, str]] = field(default_factory=dict)

    def __post_init__(self) -> None:
        prefixes = [self.named[0], *(prefix for prefix, _ in self.roles.values())]
        first_chars = {marker[:1] for marker in self.markers}
        if len(set(prefixes)) < len(prefixes) or any(
            len(marker) < 2 or "\\" in marker or first_chars & set(marker[1:])
            for marker in self.markers
        ):
            raise ValueError(
                "markers must differ, hold no backslash and be unable to overlap"
            )

    @property
    def markers(self) -> list[str]:
        """All markers, longest first."""
        role_markers = (marker for pair in self.roles.values() for marker in pair)
        return sorted(
            {*self.named, *role_markers}, key=lambda marker: (-len(marker), marker)
        )

    def escape(self, text: Column) -> Column:
        """Escape backslashes and markers in the text."""
        text = replace(text, lit("\\"), lit("\\\\"))
        for marker in self.markers:
            text = replace(text, lit(marker), lit(f"{marker[0]}\\{marker[1:]}"))
        return text

    @staticmethod
    def unescape(text: str) -> str:
        """Restore the original text by reversing ``escape``."""
        return re.sub(r"\\(.)", r"\1", text, flags=re.DOTALL)

    def around(self, role: Column) -> tuple[Column, Column]:
        """Return the prefix and suffix for a turn with the given role."""
        header_start, header_end, suffix = map(lit, self.named)
        prefix = concat(header_start, self.escape(role), header_end)
        for name, (role_prefix, role_suffix) in self.roles.items():
            prefix = when(role == name, role_prefix).otherwise(prefix)
            suffix = when(role == name, role_suffix).otherwise(suffix)
        return prefix, suffix

    def parse(self, formatted: str) -> Iterator[tuple[str, str]]:
        """Yield the role and text of each turn in a formatted conversation."""
        prefix_to_role = {prefix: name for name, (prefix, _) in self.roles.items()}
        parts = self._any_marker.split(formatted)
        sections = zip(parts[1::2], map(self.unescape, parts[2::2]))
        for marker, text in sections:
            if marker in prefix_to_role:
                yield prefix_to_role[marker], text
            elif marker == self.named[0]:
                yield text, next(sections)[1]

    @cached_property
    def _any_marker(self) -> re.Pattern:
        return re.compile(f"({'|'.join(map(re.escape, self.markers))})")


INSTRUCTION_TEMPLATE = ChatTemplate(
    named=("[ROLE]", "[/ROLE]", "[/TURN]"),
    roles={
        "system": ("[SYSTEM_PROMPT]", "[/SYSTEM_PROMPT]"),
        "user": ("[INST]", "[/INST]"),
        "assistant": ("<s>", "</s>"),
    },
)
HEADER_TEMPLATE = ChatTemplate(
    named=("<|start_header_id|>", "<|end_header_id|>", "<|eot_id|>")
)


def format_conversations(
    turns_df: DataFrame,
    template: ChatTemplate = INSTRUCTION_TEMPLATE,
    trained_roles: Collection[str] = ("assistant",),
    turns_per_part: int = TURNS_PER_PART,
) -> DataFrame:
    """Render canonical turns as rows of ``conv_id, part, n_turns, formatted, loss_spans``.

    A part covers ``turns_per_part`` consecutive turn numbers, so a typical conversation is one row
    and a very long one is spread across tasks. Concatenating its parts in order gives the full
    text. ``loss_spans`` holds the ``start`` and ``end`` offsets in ``formatted``, in code points,
    of each text from ``trained_roles``.

    Edge cases: a null role or text is treated as empty. Tied and duplicate turns are kept, ordered
    by role and text; null turn numbers sort last. Rows with a null ``conv_id`` form one
    conversation. Extra columns are ignored, and empty input produces empty output.
    """
    role = text_or_empty("role")
    prefix, suffix = template.around(role)
    rendered_df = turns_df.select(
        "conv_id",
        floor(col("turn") / turns_per_part).alias("part"),
        struct(isnull("turn"), "turn", "step", role.alias("role")).alias("place"),
        text_or_empty("text").alias("text"),
        prefix.alias("opening"),
        suffix.alias("closing"),
    )
    escaped_text = template.escape(col("text"))
    running_window = Window.partitionBy("conv_id", "part").orderBy("place", "text")
    running_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    offsets_df = (
        rendered_df.withColumn("whole", concat("opening", escaped_text, "closing"))
        .withColumn(
            "end", F.sum(length("whole")).over(running_window) - length("closing")
        )
        .withColumn("start", col("end") - length(escaped_text))
    )
    sorted_turns = sort_array(collect_list(struct("end", "whole")))
    loss_span = when(
        col("place.role").isin(list(trained_roles)), struct("start", "end")
    )
    return offsets_df.groupBy("conv_id", "part").agg(
        count("*").alias("n_turns"),
        array_join(sorted_turns["whole"], "").alias("formatted"),
        sort_array(collect_list(loss_span)).alias("loss_spans"),
    )
