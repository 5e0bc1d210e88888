from collections import Counter
from random import Random

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    make_documents,
    random_text,
)
from txnrisk.llm.components import connected_components
from txnrisk.llm.queries import near_duplicate_groups
from txnrisk.llm.simhash import (
    drop_near_duplicates,
    flip_masks_by_syndrome,
    link_fingerprints,
    simhash_groups,
)
from txnrisk.llm.tables import read_corpus_table
from txnrisk.workspace import small_table


def reference_fingerprint(text):
    words = (text or "").encode().lower().split()
    shingles = [
        b" ".join(words[start : start + 4])
        for start in range(max(len(words) - 3, bool(words)))
    ]
    hashes = np.array(
        [xxhash.xxh64_intdigest(shingle, 42) for shingle in shingles], np.uint64
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def brute_force_components(fingerprints, max_distance=4):
    """Return the minimum index in each fingerprint's connected component, using all-pairs Hamming distances."""
    values = np.array(fingerprints, np.uint64)
    adjacency = np.bitwise_count(values[:, None] ^ values) <= max_distance
    roots = np.arange(len(values))
    while not np.array_equal(
        new_roots := np.where(adjacency, roots, len(values)).min(axis=1), roots
    ):
        roots = new_roots
    return roots.tolist()


def count_shuffled_rows(plan):
    """Return the total number of shuffle records written by all exchanges in a physical plan."""
    metric = plan.metrics().get("shuffleRecordsWritten")
    children = plan.children()
    child_total = sum(
        count_shuffled_rows(children.apply(i)) for i in range(children.size())
    )
    return child_total + (metric.get().value() if metric.isDefined() else 0)


def test_hamming_code_maps_every_word_to_exactly_one_codeword():
    assert [len(masks) for masks in flip_masks_by_syndrome(1)] == [1] * 32
    assert sum(map(len, flip_masks_by_syndrome(3))) == 1 + 31 + 465 + 4495


@pytest.mark.parametrize(("distance", "pack_size"), [(4, 1024), (3, 3)])
def test_components_match_brute_force_on_chains_and_dense_clusters(
    spark, distance, pack_size
):
    rng = Random(distance)
    values = [0, 2**64 - 1, *(rng.getrandbits(64) for _ in range(60))]
    for _ in range(900):
        bit_range = rng.choice([range(64), range(32), range(28, 64)])
        bits = rng.sample(bit_range, rng.randint(distance, distance + 1))
        values.append(rng.choice(values[-80:]) ^ sum(1 << bit for bit in bits))
    values += [values[5] ^ rng.getrandbits(9) << 40 for _ in range(100)]
    signed = np.unique(np.array(values, np.uint64).view(np.int64))
    df = small_table(spark, zip(signed.tolist()), "fingerprint long")
    roots = dict(
        connected_components(link_fingerprints(df, distance, pack_size))
        .select("node", "root")
        .collect()
    )
    expected = signed[brute_force_components(signed.view(np.uint64), distance)]
    assert [roots.get(value, value) for value in signed.tolist()] == expected.tolist()


@pytest.mark.parametrize(
    ("distance", "batch_rows"), [*((distance, 10_000) for distance in range(8)), (4, 7)]
)
def test_isolated_pairs_are_linked_for_any_bit_positions_and_batch_size(
    spark, setting, distance, batch_rows
):
    setting("spark.sql.execution.arrow.maxRecordsPerBatch", batch_rows)
    rng, pairs = Random(distance), []
    for n_bits in (distance, distance + 1):
        for n_low in [*range(n_bits + 1)] * 40:
            bits = rng.sample(range(32), n_low) + rng.sample(
                range(32, 64), n_bits - n_low
            )
            value = rng.getrandbits(64)
            pairs.append((value, value ^ sum(1 << bit for bit in bits)))
    signed = np.array(pairs, np.uint64).view(np.int64)
    df = small_table(spark, zip(np.unique(signed).tolist()), "fingerprint long")
    expected = {
        (max(pair), min(pair))
        for pair in signed[: 40 * (distance + 1)].tolist()
        if distance
    }
    assert set(map(tuple, link_fingerprints(df, distance).collect())) == expected


def test_unmatched_fingerprint_is_shuffled_about_24_times(spark, setting):
    setting("spark.sql.adaptive.enabled", "false")
    setting("spark.sql.autoBroadcastJoinThreshold", "-1")
    edges = link_fingerprints(
        spark.range(5000).select(F.xxhash64("id").alias("fingerprint"))
    )
    assert edges.collect() == []
    assert (
        5000
        < count_shuffled_rows(edges._jdf.queryExecution().executedPlan())
        < 25 * 5000
    )


def test_skewed_bucket_is_split_across_tasks(spark, setting):
    setting("spark.sql.adaptive.enabled", "false")
    # A codeword probes only its own bucket, so these fingerprints collide only on their shared low 32 bits.
    fingerprints = sorted(codeword << 32 for codeword in flip_masks_by_syndrome(3)[0])
    edges = link_fingerprints(
        small_table(spark, zip(fingerprints), "fingerprint long"), pack_size=8
    )
    assert edges.select(F.spark_partition_id()).distinct().count() > 4
    assert sorted(map(tuple, connected_components(edges).collect())) == [
        (value, 0) for value in fingerprints[1:]
    ]


def test_long_chain_forms_one_component(spark):
    nodes = Random(1).sample(range(200), 200)
    edges = small_table(
        spark,
        [(max(pair), min(pair)) for pair in zip(nodes, nodes[1:])],
        "node long, root long",
    )
    assert sorted(map(tuple, connected_components(edges).collect())) == [
        (node, 0) for node in range(1, 200)
    ]


def test_edge_case_texts_and_duplicates_match_brute_force(spark):
    long_text = random_text(Random(1), 100_000)
    texts = [
        *EDGE_CASE_TEXTS,
        long_text,
        long_text + " end",
        "A b\tC\r\nd",
        "a B c  D",
        "É",
        "é",
        "five words make two shingles",
    ]
    fingerprints = [reference_fingerprint(text) for text in texts]
    rows = collect_sorted_by_id(simhash_groups(make_documents(spark, texts)))
    assert [
        (row["fingerprint"] % 2**64, row["component_id"]) for row in rows
    ] == list(zip(fingerprints, brute_force_components(fingerprints)))


def test_grouping_handles_null_and_duplicate_ids_and_texts(spark):
    ids = [7, 3, 3, 3, None, None, 9, 8, 8]
    texts = ["a b", "a b", "a b", "other", "a b", "alone", "", None, None]
    groups = simhash_groups(make_documents(spark, texts, ids=ids)).select(
        "doc_id", "component_id"
    )
    expected = [(7, 3), (3, 3), (3, 3), (None, 3), (None, None), (9, 8), (8, 8)]
    assert Counter(map(tuple, groups.collect())) == Counter(expected)
    assert simhash_groups(make_documents(spark, [])).isEmpty()


def test_drop_near_duplicates_keeps_one_row_per_group_and_all_columns(spark):
    docs = make_documents(
        spark,
        ["a b", "a b", "a b", "other", "a b", "alone"],
        ids=[7, 3, 3, 3, None, None],
    )
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert sorted((row.text, row.doc_id) for row in deduplicated_df.collect()) == [
        ("a b", 3),
        ("alone", None),
        ("other", 3),
    ]
    assert drop_near_duplicates(make_documents(spark, [])).isEmpty()


def test_near_duplicate_groups_query_matches_brute_force(spark, small_data):
    docs = collect_sorted_by_id(read_corpus_table(spark, small_data, "documents"))
    fingerprints = [reference_fingerprint(doc["text"]) for doc in docs]
    assert [
        tuple(row.values())
        for row in collect_sorted_by_id(near_duplicate_groups(spark, small_data))
    ] == [
        (doc["doc_id"], f"{value:016x}", docs[root_index]["doc_id"])
        for doc, value, root_index in zip(
            docs, fingerprints, brute_force_components(fingerprints)
        )
    ]
