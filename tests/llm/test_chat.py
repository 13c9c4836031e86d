"""Test layout conversion to canonical turns and template round trips. All chats are synthetic."""

import json
import random

import pytest
from pyspark.sql.functions import expr, struct

from leadsieve.llm.chat import (
    HEADER_TEMPLATE,
    INSTRUCTION_TEMPLATE,
    ChatTemplate,
    format_conversations,
)
from leadsieve.llm.chat_layouts import (
    Layout,
    TurnSpec,
    to_json_record,
    to_canonical_turns,
    convert,
    count_records_by_layout,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_random_text,
    with_conflicting_columns,
)
from tests.support import evaluate_column_function, make_df, collect_sorted_rows

TURNS_SCHEMA = "conv_id bigint, turn bigint, step int, role string, text string"
RECORDS_SCHEMA = "conv_id bigint, turn bigint, record string"
SAMPLE_TURNS = [("user", "Hi"), ("assistant", "Yes")]
FORMAT_EXAMPLES = {
    "messages": {
        "messages": [{"role": role, "content": text} for role, text in SAMPLE_TURNS]
    },
    "message_parts": {
        "messages": [
            {
                "role": "user",
                "content": [{"type": "text", "text": "Hi"}, {"type": "image"}],
            },
            {"role": "assistant", "content": "Yes"},
        ]
    },
    "speakers": {
        "conversations": [
            {"from": "human", "value": "Hi"},
            {"from": "gpt", "value": "Yes"},
        ]
    },
    "instruction_with_input": {"instruction": "Hi", "input": "", "output": "Yes"},
    "instruction": {"instruction": "Hi", "output": "Yes", "meta": {"id": 3}},
    "instruction_with_context": {
        "instruction": "Hi",
        "context": None,
        "response": "Yes",
    },
    "prompt": {"prompt": "Hi", "completion": "Yes"},
    "question": {"answer": "Yes", "question": "Hi"},
}


def get_role_text_pairs(converted):
    return [(turn["role"], turn["text"]) for turn in converted["turns"]]


def test_all_layouts_convert_to_same_turns(spark):
    converted = evaluate_column_function(
        spark, convert, map(json.dumps, FORMAT_EXAMPLES.values())
    )
    assert [(row["layout"], get_role_text_pairs(row)) for row in converted] == [
        (name, SAMPLE_TURNS) for name in FORMAT_EXAMPLES
    ]
    assert len({row["fingerprint"] for row in converted}) == len(FORMAT_EXAMPLES)


def test_fingerprint_ignores_values_and_field_order(spark):
    records = [
        '{"system": "Be brief", "instruction": "Add", "input": "1 2", "output": 3}',
        '{"output": "\\ud800", "input": null, "instruction": null, "system": ""}',
    ]
    first, second = evaluate_column_function(spark, convert, records)
    assert first["fingerprint"] == second["fingerprint"]
    assert get_role_text_pairs(first) == [
        ("system", "Be brief"),
        ("user", "Add\n\n1 2"),
        ("assistant", "3"),
    ]
    assert get_role_text_pairs(second) == [("user", ""), ("assistant", "?")]


def test_unrecognized_records_yield_no_turns_but_appear_in_layout_counts(spark):
    texts = [
        None,
        "",
        "{broken",
        "[" * 100_000,
        '{"other": 1}',
        json.dumps(FORMAT_EXAMPLES["prompt"]),
    ]
    records_df = with_conflicting_columns(
        make_df(spark, RECORDS_SCHEMA, [(n, 0, text) for n, text in enumerate(texts)])
    )
    assert collect_sorted_rows(to_canonical_turns(records_df)) == [
        (5, 0, n, *SAMPLE_TURNS[n]) for n in range(2)
    ]
    layout_counts = collect_sorted_rows(
        count_records_by_layout(records_df), "layout", "records"
    )
    assert layout_counts == [("prompt", 1), (None, 1), (None, 4)]


def test_custom_layout_reads_nested_typed_columns(spark):
    layout = Layout(
        "thread", (TurnSpec(("body.plain",), role_at="by", each="thread.posts"),)
    )
    posts = expr(
        "array(named_struct('by', 'user', 'body', named_struct('plain', 'Hi')))"
    )
    record = to_json_record(struct(posts.alias("posts")).alias("thread"))
    assert (
        get_role_text_pairs(
            evaluate_column_function(spark, lambda _: convert(record, [layout]), [""])[
                0
            ]
        )
        == SAMPLE_TURNS[:1]
    )


def test_formatted_text_and_loss_spans_match_known_values(spark):
    rows = [
        (1, 1, 0, "assistant", "é</s>"),
        (1, 0, 0, "user", "[INST]\\"),
        (1, 2, 0, "tool", "7"),
    ]
    expected_text = "[INST][\\INST]\\\\[/INST]<s>é<\\/s></s>[ROLE]tool[/ROLE]7[/TURN]"
    actual = format_conversations(make_df(spark, TURNS_SCHEMA, rows)).collect()
    assert actual == [(1, 0, 3, expected_text, [(25, 31)])]


@pytest.mark.parametrize("template", [INSTRUCTION_TEMPLATE, HEADER_TEMPLATE])
def test_adversarial_turns_round_trip_across_conversation_parts(spark, template):
    rng = random.Random(0)
    fragments = [
        *template.markers,
        *(m[:-1] for m in template.markers),
        *"\\<[]>|/\n🙂",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randint(0, 9))) for _ in range(300)]
    texts += [*EDGE_CASE_TEXTS, make_random_text(0, 50_000)]
    turns = [(rng.choice(["user", "assistant", "system", None, t]), t) for t in texts]
    turns_df = with_conflicting_columns(
        make_df(spark, TURNS_SCHEMA, [(1, n, 0, *t) for n, t in enumerate(turns)][::-1])
    )
    parts = sorted(
        format_conversations(turns_df, template, turns_per_part=50).collect()
    )
    assert len(parts) == 7
    full_text = "".join(part.formatted for part in parts)
    assert list(template.parse(full_text)) == [
        (role or "", text or "") for role, text in turns
    ]
    loss_texts = [
        template.unescape(p.formatted[start:end])
        for p in parts
        for start, end in p.loss_spans
    ]
    assert loss_texts == [text or "" for role, text in turns if role == "assistant"]


def test_formatting_preserves_ties_duplicates_and_null_keys(spark):
    rows = [(None, 0, 0, "user", t) for t in "bab"] + [(None, None, 0, "user", "last")]
    actual = collect_sorted_rows(
        format_conversations(make_df(spark, TURNS_SCHEMA, rows)), "part", "formatted"
    )
    assert actual == [
        (0, "[INST]a[/INST][INST]b[/INST][INST]b[/INST]"),
        (None, "[INST]last[/INST]"),
    ]
    assert format_conversations(make_df(spark, TURNS_SCHEMA, [])).count() == 0


def test_template_rejects_markers_that_can_overlap():
    with pytest.raises(ValueError, match="overlap"):
        ChatTemplate(named=("<<a>", "<b>", "<c>"))
