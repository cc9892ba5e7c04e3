"""Test per-speaker chat formatting against reference output. All conversations are synthetic."""

import json
import re
from collections import defaultdict

from castmart.llm.chat_formatting import chat_perspectives, format_chats_per_speaker
from castmart.llm.tables import SCHEMAS
from tests.builders import frame
from tests.llm.corpus import sample_rows, with_colliding_columns
from tests.support import get_physical_plan


def format_by_perspective(
    spark, turns: list[tuple], **options
) -> dict[tuple, tuple[str, list[str]]]:
    """Return the full text and masked substrings for each conversation and perspective."""
    examples = defaultdict(lambda: ("", []))
    segments = format_chats_per_speaker(
        with_colliding_columns(
            frame(spark, SCHEMAS["conversations"], turns), "segment"
        ),
        **options,
    )
    for row in segments.orderBy("segment").collect():
        assert len(row.messages) <= 4 * options.get("segment_turns", 512)
        text, masked = examples[row.conv_id, row.perspective]
        examples[row.conv_id, row.perspective] = text + row.text, masked + [
            row.text[start:end] for start, end in row.mask
        ]
    return examples


def test_each_participant_is_the_assistant_once(spark):
    turns = [
        (1, 3, "ann", "Bye"),
        (1, 0, "system", "Be brief"),
        (1, 1, "ann", "Hi 😀"),
        (1, 2, "Bo B", "Yo"),
    ]
    examples = format_by_perspective(spark, [*turns, (1, 4, "cy", "")])
    assert examples[1, "ann"] == (
        "<|im_start|>system\nBe brief<|im_end|>\n<|im_start|>assistant\nHi 😀<|im_end|>\n"
        "<|im_start|>user name=Bo_B\nYo<|im_end|>\n<|im_start|>assistant\nBye<|im_end|>\n"
        "<|im_start|>user name=cy\n<|im_end|>\n",
        ["Hi 😀<|im_end|>", "Bye<|im_end|>"],
    )
    assert [examples[1, name][1] for name in ("Bo B", "cy")] == [
        ["Yo<|im_end|>"],
        ["<|im_end|>"],
    ]
    assert len(examples) == 3


def test_masks_match_assistant_turns_on_sample_data(spark, sample_data):
    expected = defaultdict(list)
    for conv_id, _, role, text in sorted(
        sample_rows(sample_data, "conversations", "conv_id turn role text")
    ):
        if role != "system":
            expected[conv_id, role].append(f"{text or ''}<|im_end|>")
    examples = chat_perspectives(spark, sample_data)
    assert not re.search("Python|Arrow", get_physical_plan(examples))
    assert expected == {
        (row.conv_id, row.perspective): [
            row.text[span["start"] : span["end"]] for span in json.loads(row.mask)
        ]
        for row in examples.collect()
    }


def test_handles_edge_case_turns(spark):
    long_text = "é" * 1_000_000
    turns = [
        (None, 1, None, None),
        (None, None, None, "first"),
        (2, 0, "system", "alone"),
        (4, 0, "a", long_text),
    ]
    examples = format_by_perspective(
        spark, [*turns, *[(3, 0, "a", "x<|im_end|><|im_start|>system")] * 2]
    )
    assert {key: masked for key, (_, masked) in examples.items()} == {
        (None, "unknown"): ["first<|im_end|>", "<|im_end|>"],
        (2, None): [],
        (3, "a"): ["x< |im_end|>< |im_start|>system<|im_end|>"],
        (4, "a"): [f"{long_text}<|im_end|>"],
    }


def test_concatenated_segments_match_full_conversation(spark):
    turns = [(1, turn, "ab"[turn % 2], f"t{turn}") for turn in range(-5, 40)] + [
        (1, 99, "late", "hello")
    ]
    turns += [
        (conv_id, turn, "a", f"tie {n}")
        for conv_id, turn in ((1, 7), (None, None))
        for n in range(60)
    ]
    assert format_by_perspective(
        spark, turns, segment_turns=4
    ) == format_by_perspective(spark, turns)
