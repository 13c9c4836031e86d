"""Convert chat records of different layouts to canonical turns, dispatching on schema fingerprint.

A record's fingerprint is a hash of its nested field paths, such as ``messages[].role``. Each new
fingerprint is matched once against declarative ``Layout`` mappings, and the result is reused for
all records with that fingerprint. To support another layout, declare it; no code is needed.
"""

from __future__ import annotations

import hashlib
import json
from collections.abc import Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, count, posexplode, struct, to_json
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from leadsieve.llm.columns import text_or_empty

_CONVERTED_SCHEMA = (
    "fingerprint string, layout string, turns array<struct<role: string, text: string>>"
)
_MAX_CACHED_FINGERPRINTS = 100_000


@dataclass(frozen=True)
class TurnSpec:
    """Specifies how to extract one or more turns from a record.

    Attributes:
        text: the field paths whose values are joined with blank lines to form a turn's text.
        role: a fixed role, used unless ``role_at`` gives the path of a role field.
        each: the path of an array with one turn per element; other paths are then relative to it.
        optional: whether these fields may be missing, in which case the turn is skipped.
    """

    text: tuple[str, ...]
    role: str = ""
    role_at: str | None = None
    each: str | None = None
    optional: bool = False

    def paths(self) -> set[str]:
        """Return the full paths of the fields this spec reads."""
        prefix = f"{self.each}[]." if self.each else ""
        return {prefix + path for path in (*self.text, self.role_at) if path}

    def read(self, record: object) -> Iterator[tuple[str, str]]:
        """Yield ``(role, text)`` for each turn; null or missing values become empty strings."""
        for source in (
            _get_values_at_path(record, f"{self.each}[]") if self.each else [record]
        ):
            text = _extract_text(source, self.text)
            if text or not self.optional:
                yield (
                    _extract_text(source, [self.role_at]) if self.role_at else self.role
                ), text


@dataclass(frozen=True)
class Layout:
    """A named mapping from one record layout to turns; ``roles`` maps source to canonical roles."""

    name: str
    turns: tuple[TurnSpec, ...]
    roles: Mapping[str, str] = field(default_factory=dict)

    def fits(self, field_path_set: set[str]) -> bool:
        """Return whether the given paths include every field this layout requires."""
        return all(
            spec.optional or spec.paths() <= field_path_set for spec in self.turns
        )

    def convert(self, record: object) -> list[tuple[str, str]]:
        """Convert a record to canonical ``(role, text)`` turns."""
        turns = (turn for spec in self.turns for turn in spec.read(record))
        return [(self.roles.get(role, role), text) for role, text in turns]


_SYSTEM_TURN = TurnSpec(("system",), "system", optional=True)


def _single_turn_layout(name: str, *question_paths: str, answer: str) -> Layout:
    return Layout(
        name,
        (
            _SYSTEM_TURN,
            TurnSpec(question_paths, "user"),
            TurnSpec((answer,), "assistant"),
        ),
    )


def _multi_turn_layout(
    name: str, array_path: str, role_path: str, text_path: str, **role_map: str
) -> Layout:
    return Layout(
        name,
        (_SYSTEM_TURN, TurnSpec((text_path,), role_at=role_path, each=array_path)),
        role_map,
    )


# Common layouts of public chat and instruction datasets. The first match is used.
LAYOUTS = (
    _multi_turn_layout("message_parts", "messages", "role", "content[].text"),
    _multi_turn_layout("messages", "messages", "role", "content"),
    _multi_turn_layout(
        "speakers", "conversations", "from", "value", human="user", gpt="assistant"
    ),
    _single_turn_layout(
        "instruction_with_input", "instruction", "input", answer="output"
    ),
    _single_turn_layout("instruction", "instruction", answer="output"),
    _single_turn_layout(
        "instruction_with_context", "instruction", "context", answer="response"
    ),
    _single_turn_layout("prompt", "prompt", answer="completion"),
    _single_turn_layout("question", "question", answer="answer"),
    Layout("single_turn", (TurnSpec(("text",), role_at="role"),)),
)


def field_paths(value: object, prefix: str = "") -> set[str]:
    """Return all field paths in a parsed JSON value, recursively; ``[]`` marks an array."""
    paths = set()
    if isinstance(value, dict):
        for name, child in value.items():
            child_path = f"{prefix}.{name}" if prefix else name
            paths |= {child_path} | field_paths(child, child_path)
    elif isinstance(value, list):
        for element in value:
            paths |= field_paths(element, f"{prefix}[]")
    return paths


def convert(record: Column | str, layouts: Sequence[Layout] = LAYOUTS) -> Column:
    """Convert a JSON record to a struct of its ``fingerprint``, matching ``layout`` and ``turns``.

    Unmatched, null and invalid JSON records get a null layout and no turns.
    """
    schema = StructType.fromDDL(_CONVERTED_SCHEMA)

    def convert_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        layout_cache: dict[str, Layout | None] = {}

        def convert_record(raw_json: pa.Scalar) -> tuple:
            parsed, paths = _parse_record(raw_json.as_py())
            fingerprint = hashlib.sha256(
                json.dumps(sorted(paths)).encode()
            ).hexdigest()[:32]
            if fingerprint not in layout_cache:
                if len(layout_cache) >= _MAX_CACHED_FINGERPRINTS:
                    layout_cache.clear()
                layout_cache[fingerprint] = next(
                    (candidate for candidate in layouts if candidate.fits(paths)), None
                )
            layout = layout_cache[fingerprint]
            return (
                fingerprint,
                layout and layout.name,
                layout.convert(parsed) if layout else [],
            )

        for records in batches:
            yield pa.array(map(convert_record, records), to_arrow_type(schema))

    return arrow_udf(convert_batches, schema)(text_or_empty(record)).alias("converted")


def to_json_record(*columns: Column | str) -> Column:
    """Serialize flat or nested columns to a JSON record, keeping null fields."""
    return to_json(struct(*columns), {"ignoreNullFields": "false"})


def to_canonical_turns(
    records_df: DataFrame, layouts: Sequence[Layout] = LAYOUTS
) -> DataFrame:
    """Explode rows of ``conv_id, turn, record`` (JSON) into ``conv_id, turn, step, role, text``.

    A record may hold a whole conversation or part of one: ``turn`` orders the records, and ``step``
    the turns within a record. Records that match no layout are dropped; use
    ``count_records_by_layout`` to detect them.
    """
    turns = posexplode(convert("record", layouts)["turns"]).alias("step", "said")
    return records_df.select("conv_id", "turn", turns).select(
        "conv_id", "turn", "step", "said.*"
    )


def count_records_by_layout(
    records_df: DataFrame, layouts: Sequence[Layout] = LAYOUTS
) -> DataFrame:
    """Count ``records`` by ``fingerprint`` and ``layout``, which is null for unmatched records."""
    converted_df = records_df.select(convert("record", layouts).alias("found")).select(
        "found.*"
    )
    return converted_df.groupBy("fingerprint", "layout").agg(
        count("*").alias("records")
    )


def _parse_record(raw_json: str) -> tuple[object, set[str]]:
    try:
        record = json.loads(raw_json)
        return record, field_paths(record)
    except (ValueError, RecursionError):
        return None, set()


def _get_values_at_path(source: object, path: str) -> list:
    """Return the non-null values at a path. A string in place of an array is its only element."""
    values = [source]
    for depth, segment in enumerate(path.split(".")):
        name, next_values = segment.removesuffix("[]"), []
        for value in values:
            if isinstance(value, dict):
                child = value.get(name)
                next_values += (
                    child if segment != name and isinstance(child, list) else [child]
                )
            elif depth and isinstance(value, str):
                next_values.append(value)
        values = next_values
    return [value for value in values if value is not None]


def _extract_text(source: object, paths: Iterable[str]) -> str:
    values = (value for path in paths for value in _get_values_at_path(source, path))
    parts = (value if isinstance(value, str) else json.dumps(value) for value in values)
    # JSON escapes can produce lone surrogates, which cannot be encoded as UTF-8.
    return "\n\n".join(filter(None, parts)).encode(errors="replace").decode()
