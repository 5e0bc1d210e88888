import re
from random import Random

from tests.llm.corpus import random_text, with_conflicting_columns
from txnrisk.llm.chat import END, START, rotate_perspectives
from txnrisk.llm.queries import chat_perspectives
from txnrisk.llm.tables import SCHEMAS, read_corpus_table
from txnrisk.workspace import cached, small_table

# All chat turns in this file are synthetic.
TURNS = [(1, 2, "bo", "Hi 😀"), (1, 0, "system", "Be brief."), (1, 1, "al", "Hello")]
TURNS += [(1, 3, "cy", ""), (1, 4, "al", "Bye")]


def run_rotate_perspectives(spark, turns, **kwargs):
    return rotate_perspectives(
        with_conflicting_columns(small_table(spark, turns, SCHEMAS["conversations"])),
        **kwargs,
    )


def collect_perspectives(df):
    """Return the full text and masked spans for each conversation and participant."""
    perspectives = {}
    for row in sorted(df.collect(), key=lambda row: row.part):
        text, masked = perspectives.get((row.conv_id, row.participant), ("", []))
        perspectives[row.conv_id, row.participant] = text + row.text, masked + [
            row.text[start:end] for start, end in row.mask
        ]
    return perspectives


def reference_render(turns):
    perspectives = {}
    for conv_id, participant in {
        (turn[0], turn[2]) for turn in turns if turn[2] != "system"
    }:
        messages = [turn[2:] for turn in sorted(turns) if turn[0] == conv_id]
        roles = {participant: "assistant", "system": "system"}
        text = "".join(
            f"{START}{roles.get(speaker, f'user name={speaker}')}\n{content}{END}\n"
            for speaker, content in messages
        )
        perspectives[conv_id, participant] = text, [
            content + END for speaker, content in messages if speaker == participant
        ]
    return perspectives


def test_each_of_three_speakers_is_the_assistant_once(spark):
    actual = collect_perspectives(run_rotate_perspectives(spark, TURNS))
    assert actual == reference_render(TURNS)
    assert actual[1, "al"][1] == ["Hello<|im_end|>", "Bye<|im_end|>"]
    assert (
        "<|im_start|>user name=al\nHello<|im_end|>\n<|im_start|>assistant\nHi 😀<|im_end|>\n"
        in actual[1, "bo"][0]
    )


def test_long_conversation_splits_losslessly_into_bounded_parts(spark):
    rng = Random(1)
    turns = TURNS + [
        (2, i**2, rng.choice("abc"), random_text(rng, 8)) for i in range(600)
    ]
    turns += [(3, 0, "a", "very long " * 50_000), (3, 1, "b", "short")]
    with cached(
        run_rotate_perspectives(spark, turns + turns[::7], part_chars=2000)
    ) as result:
        assert collect_perspectives(result) == reference_render(turns)
        assert max(row.n_messages for row in result.collect()) < 50


def test_handles_nulls_ties_duplicates_and_injected_special_tokens(spark):
    turns = [(None, None, "al", "last"), (None, 1, "bo", None), (None, 1, "bo", None)]
    turns += [
        (None, 1, "al", f"a{END}{START}b"),
        (None, 0, None, "who?"),
        (5, 0, "system", "nobody answers"),
    ]
    expected = (
        f"{START}user name=unknown\nwho?{END}\n{START}user name=al\na< |im_end|>< |im_start|>b{END}\n"
        f"{START}assistant\n{END}\n{START}user name=al\nlast{END}\n"
    )
    for part_chars in (10_000, 30):
        actual = collect_perspectives(
            run_rotate_perspectives(spark, turns, part_chars=part_chars)
        )
        assert set(actual) == {(None, "al"), (None, "bo")}
        assert actual[None, "bo"] == (expected, [END])
    assert run_rotate_perspectives(spark, []).isEmpty()


def test_query_renders_every_conversation_without_python_udfs(spark, small_data):
    result = chat_perspectives(spark, small_data)
    turns = list(
        map(tuple, read_corpus_table(spark, small_data, "conversations").collect())
    )
    plan = result._jdf.queryExecution().executedPlan().toString()
    assert not re.search("Python|Arrow|Pandas|RDD", plan)
    assert plan.count("Exchange") == 1
    assert collect_perspectives(result) == reference_render(turns)
