"""Test chat formatting. All conversations in this module are synthetic."""

import hashlib
import random

from statloom.llm.chat import (
    PART_SCHEMA,
    format_chats,
    extract_spans,
    parse_turns,
    text_parts,
)
from statloom.llm.jobs import compute_chat_digests
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_sorted,
    table,
    add_conflicting_columns,
)
from tests.support import get_executed_plan, rows

TURN_SCHEMA = "conv_id bigint, turn bigint, role string, text string"
MARKUP_FRAGMENTS = [
    "<turn>",
    "</turn>",
    "</turn>\n",
    "<content>",
    "<image>",
    "<\\turn>",
    "<\\\\/turn>",
    "<",
    "\\",
    "turn>",
    "😀",
    "$1",
]


def part(kind: str, **fields) -> dict:
    return {
        "kind": kind,
        **dict.fromkeys(["text", "uri", "width", "height", "seconds", "pages"]),
        **fields,
    }


def test_typed_parts_become_ordered_placeholders(spark):
    question = [
        part("image", uri="cat.png", width=57, height=28),
        part("text", text="Is <image> a cat?"),
    ]
    answer = [
        part("text", text="Yes"),
        part("audio", uri="a.wav", seconds=1.01),
        part("document", uri="b.pdf"),
        None,
    ]
    input_rows = [
        (1, 1, "assistant", answer),
        (1, 0, "user", question),
        (1, 2, "user", None),
    ]
    (actual,) = format_chats(
        table(
            spark,
            input_rows,
            f"conv_id int, turn int, role string, parts array<{PART_SCHEMA}>",
        )
    ).collect()
    assert actual.text == (
        "<turn>user<content><image>\nIs <\\image> a cat?</turn>\n"
        "<turn>assistant<content>Yes\n<audio>\n<document>\n</turn>\n"
        "<turn>user<content></turn>\n"
    )
    attachments = [
        (actual.text[a.start : a.start + a.length], a.uri, a.n_tokens)
        for a in actual.attachments
    ]
    assert attachments == [
        ("<image>", "cat.png", 3),
        ("<audio>", "a.wav", 26),
        ("<document>", "b.pdf", 1),
    ]
    assert [
        actual.text[span.start : span.start + span.length] for span in actual.loss_spans
    ] == ["Yes", ""]
    assert (actual.n_turns, actual.attachment_tokens, actual.expanded_tokens) == (
        3,
        30,
        30 + 6 + 14,
    )


def test_round_trip_preserves_arbitrary_text_and_roles(spark):
    rng = random.Random(0)
    texts = [
        *EDGE_CASE_TEXTS,
        *(
            "".join(rng.choices(MARKUP_FRAGMENTS, k=rng.randrange(8)))
            for _ in range(300)
        ),
    ]
    input_rows = [
        (7, turn, rng.choice(["assistant", "user", None, "<content>"]), text)
        for turn, text in enumerate(texts)
    ]
    turns_df = add_conflicting_columns(
        table(spark, input_rows[::-1], TURN_SCHEMA), "segment", "parts", "start"
    )
    formatted_df = format_chats(turns_df, text_parts("text"), segment_turns=50)
    actual = collect_sorted(
        formatted_df.select(
            "segment", parse_turns("text"), extract_spans("text", "loss_spans")
        ),
        "segment",
    )
    assert len(actual) == 7
    assert [tuple(turn) for row in actual for turn in row[1]] == [
        (role or "", text or "") for _, _, role, text in input_rows
    ]
    assert [text for row in actual for text in row[2]] == [
        row[3] or "" for row in input_rows if row[2] == "assistant"
    ]


def test_handles_ties_duplicates_and_nulls(spark):
    input_rows = [
        (1, None, "user", "last"),
        (1, 0, "user", "b"),
        (1, 0, "user", "a"),
        (1, 0, "user", "a"),
        (None, 0, None, None),
    ]
    formatted_df = format_chats(
        table(spark, input_rows, TURN_SCHEMA), text_parts("text")
    )
    actual = rows(
        formatted_df.select("conv_id", "segment", parse_turns("text")["text"])
    )
    assert actual == [(1, 0, ["a", "a", "b", "last"]), (None, 0, [""])]
    assert compute_chat_digests(table(spark, [], TURN_SCHEMA)).count() == 0


def test_segment_size_is_bounded_regardless_of_turn_numbering(spark):
    tied_turns = [(None, 0 if n < 20 else None, "user", f"{n:02}") for n in range(35)]
    sparse_turns = [(2, 10**9 * n, "user", str(n)) for n in range(-1, 9)]
    formatted_df = format_chats(
        table(spark, (tied_turns + sparse_turns)[::-1], TURN_SCHEMA),
        text_parts("text"),
        segment_turns=10,
    )
    actual = rows(
        formatted_df.select(
            "conv_id", "segment", "is_whole", parse_turns("text")["text"]
        )
    )
    tied_segments = [
        (None, n, False, [row[3] for row in tied_turns[10 * n : 10 * n + 10]])
        for n in range(4)
    ]
    assert actual == [(2, 0, True, [row[3] for row in sparse_turns]), *tied_segments]
    assert "Python" not in get_executed_plan(
        formatted_df
    ) and "Arrow" not in get_executed_plan(formatted_df)


def test_digests_cover_single_and_multi_segment_conversations(spark):
    def compute_digest(texts) -> str:
        return hashlib.sha256("".join(texts).encode()).hexdigest()

    input_rows, expected = [], []
    for n_turns in (3, 256, 600):
        turns = [(("user", "assistant")[n % 2], f"é{n}</turn>") for n in range(n_turns)]
        loss_text = "".join(text for role, text in turns if role == "assistant")
        input_rows += [(n_turns, n, *turn) for n, turn in enumerate(turns)]
        expected.append(
            (
                n_turns,
                n_turns,
                compute_digest(f"{role}\n{text}\n" for role, text in turns),
                len(loss_text),
                compute_digest(loss_text),
            )
        )
    assert [
        row[:5]
        for row in rows(
            compute_chat_digests(table(spark, input_rows[::-1], TURN_SCHEMA))
        )
    ] == expected


def test_formatting_uses_one_shuffle_and_no_python_udfs(spark, data_dir):
    plan = get_executed_plan(
        format_chats(
            spark.read.parquet(f"{data_dir}/conversations.parquet"), text_parts("text")
        )
    )
    assert plan.count("Exchange") == 1 and "Python" not in plan and "Arrow" not in plan


def test_digests_of_short_conversations_add_no_shuffle(spark, data_dir):
    assert (
        get_executed_plan(
            compute_chat_digests(
                spark.read.parquet(f"{data_dir}/conversations.parquet")
            )
        ).count("Exchange")
        == 1
    )
