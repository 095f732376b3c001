"""Test that formatted chats parse back into their original turns. All turns are synthetic."""

from hashlib import sha256
from random import Random

import pytest

from fleetmart.llm.chat import format_chats, parse_chats
from fleetmart.llm.chat_digests import digest_chats
from tests.builders import frame
from tests.llm.corpus import get_executed_plan, with_clashing_columns

COLUMNS = {"conv_id": "bigint", "turn": "bigint", "role": "string", "text": "string"}


def test_consecutive_same_role_turns_share_block_and_loss_spans_cover_only_assistant_text(
    spark,
):
    turns = [
        (1, 2, "assistant", "🙂 c"),
        (1, 0, "user", "a"),
        (1, 1, "user", "b"),
        (1, 3, "assistant", "d"),
    ]
    chats_df = format_chats(
        with_clashing_columns(
            frame(spark, COLUMNS, turns), "place", "part", "formatted"
        )
    )
    (chat,) = chats_df.collect()
    assert chat.formatted == (
        "<|im_start|>user\na<|im_sep|>b<|im_end|>\n<|im_start|>assistant\n🙂 c<|im_sep|>d<|im_end|>\n"
    )
    assert [chat.formatted[start:stop] for start, stop in chat.loss_spans] == [
        "🙂 c",
        "d",
    ]
    assert chat.n_blocks == 2
    assert "Python" not in get_executed_plan(chats_df)


def test_text_and_role_cannot_inject_special_tokens(spark):
    rng = Random(0)
    fragments = [
        "<|im_end|>",
        "<|im_start|>",
        "<|im_sep|>",
        "<|lf|>",
        "<",
        "|",
        "\\",
        "<\\|",
        "\n",
        "$1",
        "a",
    ]

    def make_adversarial_text():
        return "".join(rng.choices(fragments, k=rng.randrange(5)))

    chats = {
        conv_id: [
            (
                rng.choice(["user", "assistant", make_adversarial_text()]),
                make_adversarial_text(),
            )
            for _ in range(6)
        ]
        for conv_id in range(200)
    }
    rows = [
        (conv_id, index, *turn)
        for conv_id, turns in chats.items()
        for index, turn in enumerate(turns)
    ]
    parsed_chats = parse_chats(format_chats(frame(spark, COLUMNS, rows))).collect()
    assert {
        chat.conv_id: [tuple(turn) for turn in chat.turns] for chat in parsed_chats
    } == chats
    for chat in parsed_chats:
        assert (
            chat.formatted.count("<|im_start|>")
            == chat.formatted.count("<|im_end|>")
            == chat.n_blocks
        )
        assert chat.loss_text == "".join(
            text for role, text in chats[chat.conv_id] if role == "assistant"
        )


def test_turn_order_is_deterministic_with_nulls_ties_duplicates_and_long_texts(spark):
    long_text = "é" * 1_000_000
    rows = [
        (None, None, "user", long_text),
        (None, 1, "user", "b"),
        *[(None, 1, "user", "a")] * 2,
        (None, 0, None, None),
    ]
    (chat,) = parse_chats(format_chats(frame(spark, COLUMNS, rows))).collect()
    assert [tuple(turn) for turn in chat.turns] == [
        ("", ""),
        *(("user", text) for text in ("a", "a", "b", long_text)),
    ]


def test_long_conversation_is_split_into_parts_without_losing_turns(cluster_like):
    rows = [(7, turn // 3, "user", f"{turn:04}") for turn in range(1000)] + [
        (8, 0, "user", "other")
    ]
    chats_df = parse_chats(
        format_chats(frame(cluster_like, COLUMNS, rows), turns_per_part=64)
    )
    parts = chats_df.where("conv_id = 7").orderBy("part").collect()
    assert [len(part.turns) for part in parts] == [64] * 15 + [40]
    assert [part.is_last for part in parts] == [False] * 15 + [True]
    assert [turn.text for part in parts for turn in part.turns] == [
        f"{turn:04}" for turn in range(1000)
    ]


@pytest.mark.parametrize("turns_per_part", [1, 4])
def test_concatenated_parts_match_unsplit_chat(each_session, turns_per_part):
    roles = ["user"] * 3 + ["assistant"] * 7 + [""] * 3 + ["a\n<|b"] * 4 + ["user"]
    turns = [
        (role, f"<|im_sep|>{index}\n" * (index % 3)) for index, role in enumerate(roles)
    ]
    turns_df = frame(
        each_session, COLUMNS, [(1, index, *turn) for index, turn in enumerate(turns)]
    )
    (unsplit_chat,) = parse_chats(format_chats(turns_df)).collect()
    parts = parse_chats(format_chats(turns_df, turns_per_part=turns_per_part)).collect()
    parts.sort(key=lambda part: part.part)
    assert "".join(part.formatted for part in parts) == unsplit_chat.formatted
    assert sum(part.n_blocks for part in parts) == unsplit_chat.n_blocks == 5
    assert "".join(part.loss_text for part in parts) == unsplit_chat.loss_text
    assert [tuple(turn) for part in parts for turn in part.turns] == turns


def test_digests_cover_full_conversation_regardless_of_part_count(each_session):
    turn_counts = {None: 17, 1: 1, 2: 8, 3: 9, 4: 16, 5: 300}
    chats = {
        conv_id: [
            (("user", "assistant")[turn % 2], f"é <|{turn}|> {conv_id}")
            for turn in range(n_turns)
        ]
        for conv_id, n_turns in turn_counts.items()
    }
    rows = [
        (conv_id, index, *turn)
        for conv_id, turns in chats.items()
        for index, turn in enumerate(turns)
    ]
    digests = digest_chats(
        format_chats(frame(each_session, COLUMNS, rows), turns_per_part=8)
    ).collect()
    assert len(digests) == len(chats)
    for digest in digests:
        turns = chats[digest.conv_id]
        transcript = "".join(f"{role}\n{text}\n" for role, text in turns)
        loss_text = "".join(text for _, text in turns[1::2])
        assert (digest.n_turns, digest.turns_sha256) == (
            len(turns),
            sha256(transcript.encode()).hexdigest(),
        )
        assert (digest.loss_chars, digest.loss_sha256) == (
            len(loss_text),
            sha256(loss_text.encode()).hexdigest(),
        )


def test_empty_input_returns_no_chats(spark):
    chats_df = format_chats(frame(spark, COLUMNS, []))
    assert chats_df.collect() == digest_chats(chats_df).collect() == []
