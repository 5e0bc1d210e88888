from collections import Counter
from fractions import Fraction
from random import Random

import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import with_conflicting_columns
from txnrisk.errors import NotEnoughDataError
from txnrisk.llm.mixing import (
    earliest_deadline_first,
    mix_documents,
    schedule_blocks,
    to_integer_weights,
)
from txnrisk.llm.queries import source_mix
from txnrisk.workspace import small_table

RANDOM = Random(1)
ROWS = [
    (
        doc_id,
        "x" * RANDOM.randint(0, 90),
        RANDOM.choice(["web"] * 6 + ["code", "books", None]),
    )
    for doc_id in range(400)
]
WEIGHTS = {"web": 5, "code": 3, "books": 2, None: 1}


def make_corpus(spark, rows=ROWS):
    return with_conflicting_columns(
        small_table(spark, rows, "doc_id long, text string, source string")
    )


def assert_proportional_mix(order, weights):
    """Assert that after every slot, each source is less than one block from its target share."""
    block_counts = Counter()
    total_weight = sum(weights.values())
    for n_slots, source in enumerate(order, 1):
        block_counts[source] += 1
        assert all(
            abs(block_counts[name] * total_weight - n_slots * weight) < total_weight
            for name, weight in weights.items()
        )


def test_schedule_stays_proportional_across_periods():
    for _ in range(100):
        weights = [
            RANDOM.choice([1, 2, 7, RANDOM.randint(1, 60)])
            for _ in range(RANDOM.randint(1, 9))
        ]
        assert_proportional_mix(
            [source for source, _ in earliest_deadline_first(weights)] * 2,
            dict(enumerate(weights)),
        )
    assert (
        to_integer_weights([0.5, 0.3, 0.2])
        == to_integer_weights([50, 30, 20])
        == [5, 3, 2]
    )


def test_mix_matches_sequential_scheduler(spark):
    pieces = sorted(
        schedule_blocks(make_corpus(spark), WEIGHTS, block_size=64).collect(),
        key=lambda row: row.slot,
    )
    blocks = {
        row.slot: (row.source, row.block, row.release, row.deadline) for row in pieces
    }
    block_counts = dict.fromkeys(["books", "code", "web", None], 0)
    for slot in range(len(blocks)):
        shares = {source: Fraction(WEIGHTS[source], 11) for source in block_counts}
        candidates = [
            (source, n, n // shares[source], -(-(n + 1) // shares[source]))
            for source, n in block_counts.items()
        ]
        assert blocks[slot] == min(
            (block for block in candidates if block[2] <= slot),
            key=lambda block: block[3],
        )
        block_counts[blocks[slot][0]] += 1
    assert_proportional_mix([block[0] for block in blocks.values()], WEIGHTS)

    slot_sizes, consumed_sizes = Counter(), Counter()
    for row in sorted(pieces, key=lambda row: (row.slot, row.slot_offset)):
        assert (row.slot_offset, row.piece_start) == (
            slot_sizes[row.slot],
            consumed_sizes[row.doc_id, row.epoch],
        )
        slot_sizes[row.slot] += row.piece_size
        consumed_sizes[row.doc_id, row.epoch] += row.piece_size
    assert set(slot_sizes.values()) == {64}
    assert sum(
        size != len(ROWS[doc_id][1]) + 1 for (doc_id, _), size in consumed_sizes.items()
    ) <= len(WEIGHTS)
    assert all(
        (doc_id, 0) in consumed_sizes
        for doc_id, _, source in ROWS
        if source in ("code", "books")
    )
    assert any(epoch for _, epoch in consumed_sizes)


def test_document_positions_are_independent_of_partitioning(spark):
    schedule = schedule_blocks(
        make_corpus(spark),
        {"web": 0.25, "code": 0.75, "books": 0},
        block_size=64,
        n_slots=50,
    )
    mixed = mix_documents(
        make_corpus(spark).repartition(5),
        {"web": 1, "code": 3},
        block_size=64,
        n_slots=50,
    ).collect()
    position_cols = ["slot", "slot_offset", "epoch", "doc_id"]
    expected = sorted(
        map(list, schedule.filter("piece_start = 0").select(*position_cols).collect())
    )
    assert sorted([row[name] for name in position_cols] for row in mixed) == expected
    assert all(
        (row.doc_id, row.text, row.source) == ROWS[row.doc_id] and row.key == "extra"
        for row in mixed
    )


def test_handles_nulls_duplicate_rows_and_very_long_text(spark):
    rows = [(1, None, "a"), (2, "", "a"), (2, "", "a"), (None, "y" * 999_997, "a")]
    pieces = schedule_blocks(make_corpus(spark, rows), block_size=1000)
    sizes = pieces.groupBy("doc_id").agg(F.sum("piece_size")).collect()
    assert dict(sizes) == {1: 1, 2: 1, None: 999_998}
    assert (
        mix_documents(make_corpus(spark, rows), size=F.lit(1), block_size=1).count()
        == 3
    )
    assert mix_documents(make_corpus(spark, []), WEIGHTS).isEmpty()
    with pytest.raises(NotEnoughDataError, match="web"):
        schedule_blocks(make_corpus(spark, rows), {"a": 1, "web": 1})


def test_query_keeps_each_source_within_one_block_of_target_share(spark, small_data):
    blocks = (
        source_mix(spark, small_data)
        .select("slot", "source", "weight")
        .distinct()
        .orderBy("slot")
        .collect()
    )
    assert [row.slot for row in blocks] == list(range(len(blocks)))
    weights = {
        row.source: Fraction(row.weight).limit_denominator(20_000) for row in blocks
    }
    assert sum(weights.values()) == 1
    assert_proportional_mix([row.source for row in blocks], weights)
