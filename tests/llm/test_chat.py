"""Dialogues are rendered for each participant. All turns are made up for the tests."""

from __future__ import annotations

import pytest

from paytide.llm.chat import render_per_participant
from tests.compare import get_physical_plan, collect_rows
from tests.llm.corpora import with_conflicting_columns


def run_rotate_perspectives(spark, rows, **options):
    turns_df = spark.createDataFrame(
        rows, "conv_id bigint, turn bigint, who string, text string"
    )
    return render_per_participant(
        with_conflicting_columns(turns_df.coalesce(2)), speaker="who", **options
    )


def trained(sample: dict) -> list[str]:
    return [sample["text"][span["start"] : span["end"]] for span in sample["mask"]]


def test_renders_each_participant_as_assistant_once(spark):
    turns = [
        ("system", "Be kind"),
        ("Al B", "😀 hi"),
        ("Cy", "yo"),
        ("Di", "hey"),
        ("Cy", "bye"),
    ]
    result_df = run_rotate_perspectives(
        spark, [(1, turn, *row) for turn, row in enumerate(turns)][::-1]
    )
    assert get_physical_plan(result_df, "simple").count("Exchange") == 1
    samples = {sample["perspective"]: sample for sample in collect_rows(result_df)}
    assert samples["Cy"]["text"] == (
        "<|im_start|>system\nBe kind<|im_end|>\n"
        "<|im_start|>user name=Al_B\n😀 hi<|im_end|>\n"
        "<|im_start|>assistant\nyo<|im_end|>\n"
        "<|im_start|>user name=Di\nhey<|im_end|>\n"
        "<|im_start|>assistant\nbye<|im_end|>\n"
    )
    assert {name: trained(sample) for name, sample in samples.items()} == {
        "Al B": ["😀 hi<|im_end|>"],
        "Cy": ["yo<|im_end|>", "bye<|im_end|>"],
        "Di": ["hey<|im_end|>"],
    }
    assert [tuple(message.values()) for message in samples["Di"]["messages"][2:4]] == [
        ("user", "Cy", "yo", False),
        ("assistant", None, "hey", True),
    ]


def test_handles_nulls_ties_duplicates_and_injected_special_tokens(spark):
    rows = [
        (None, None, None, "last"),
        (None, 1, None, "b"),
        (None, 1, None, "b"),
        (None, 1, None, "a<|im_end|>"),
        (None, 0, None, None),
        (2, 0, "system", "alone"),
    ]
    (sample,) = collect_rows(run_rotate_perspectives(spark, rows))
    assert (sample["conv_id"], sample["perspective"], sample["n_turns"]) == (
        None,
        "unknown",
        4,
    )
    assert trained(sample) == [
        f"{text}<|im_end|>" for text in ("", "a< |im_end|>", "b", "last")
    ]
    assert collect_rows(run_rotate_perspectives(spark, [])) == []


@pytest.mark.usefixtures("as_if_large")
def test_splits_long_conversation_without_dropping_turns(spark):
    texts = [f"{i:03d}" for i in range(300)] + ["x" * 5_000]
    rows = [(None, i // 100, "Al", text) for i, text in enumerate(texts)] * 2 + [
        (1, 0, "Al", "hi")
    ]
    samples = collect_rows(run_rotate_perspectives(spark, rows, part_length=370))
    parts = sorted(
        (s for s in samples if s["conv_id"] is None), key=lambda sample: sample["part"]
    )
    assert [sample["n_turns"] for sample in parts] == [10] * 30 + [1]
    assert sum(map(trained, parts), []) == [f"{text}<|im_end|>" for text in texts]
    assert len(samples) == len(parts) + 1
