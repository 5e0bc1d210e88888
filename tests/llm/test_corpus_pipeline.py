from random import Random

import pandas as pd
import pytest

import corpus_pipeline
from tests.llm.corpus import EDGE_CASE_TEXTS, random_text, with_conflicting_columns
from txnrisk.llm.tables import SCHEMAS
from txnrisk.llm.wand import BlockMaxIndex
from txnrisk.workspace import materialize, small_table

# Fake credential, for testing only.
SECRET = 'api_key = "Zx81kQp0Lm44TTyb"'


def write_tables(spark, folder, **tables):
    for name, rows in tables.items():
        small_table(spark, rows, SCHEMAS[name]).write.parquet(
            f"{folder}/{name}.parquet"
        )
    return str(folder)


@pytest.fixture
def planted(spark, tmp_path):
    """Write clean (0-59) and low-quality (60-79) documents, two duplicates, a benchmark leak, a secret and edge cases."""
    rng = Random(1)
    item = random_text(rng, 30)
    long_text = random_text(rng, 40_000)
    texts = [long_text, *(random_text(rng, rng.randint(60, 300)) for _ in range(59))]
    texts += [random_text(rng, 100).replace(" ", " $$$ ") for _ in range(20)]
    texts += [
        texts[1],
        f"{long_text} more",
        f"{random_text(rng, 99)} {item}",
        f"{random_text(rng, 199)} {SECRET}",
        *EDGE_CASE_TEXTS,
    ]
    sources = ["web", "web", "books", None]
    rows = [
        (doc_id, text, None, sources[doc_id % 4], len(text) if text else None)
        for doc_id, text in enumerate(texts)
    ]
    labels = [(doc_id, int(doc_id < 60), None) for doc_id in range(0, 80, 2)]
    return write_tables(
        spark,
        tmp_path,
        documents=[*rows, rows[2]],
        labels=labels,
        benchmark=[(0, item), (1, None)],
    )


def test_each_stage_handles_its_target_documents_and_preserves_schema(spark, planted):
    docs = with_conflicting_columns(spark.read.parquet(f"{planted}/documents.parquet"))
    input_dtypes, ids_by_stage = docs.dtypes, []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = materialize(stage(spark, docs, planted))
        assert docs.dtypes == input_dtypes
        ids_by_stage.append(
            sorted(
                row.doc_id
                for row in docs.select("doc_id").where("doc_id < 84").collect()
            )
        )
    clean_ids = list(range(60))
    assert ids_by_stage == [
        sorted([*clean_ids, 2, 80, 81, 82, 83]),
        [*clean_ids, 82, 83],
        [*clean_ids, 83],
        [*clean_ids, 83],
    ]
    redacted = docs.where("doc_id = 83").first()
    assert redacted.text.endswith(' [REDACTED]"') and redacted.n_chars == len(
        redacted.text
    )
    mix = (
        corpus_pipeline.mix_sources(spark, docs, planted)
        .select("doc_id", "source", "slot", "slot_offset")
        .collect()
    )
    assert len({(row.slot, row.slot_offset) for row in mix}) == len(mix)
    assert {row.source for row in mix} == {"web", "books", None}
    assert sorted(
        corpus_pipeline.run(spark, planted).select(*mix[0].asDict()).collect()
    ) == sorted(mix)


def test_empty_input_returns_empty_mix(spark, tmp_path):
    assert corpus_pipeline.run(
        spark, write_tables(spark, tmp_path, documents=[], labels=[], benchmark=[])
    ).isEmpty()


def test_cli_writes_mix_in_training_order(spark, planted, tmp_path):
    assert (
        corpus_pipeline.main(["--data", planted, "--output", str(tmp_path / "out")])
        == 0
    )
    mix = pd.concat(map(pd.read_parquet, sorted(tmp_path.glob("out/mix/*.parquet"))))
    positions = list(zip(mix.slot, mix.slot_offset))
    assert positions[0] == (0, 0) and positions == sorted(set(positions))
    assert (
        not mix.doc_id.between(60, 82).any()
        and not mix.text.str.contains(SECRET, regex=False).any()
    )


def test_cli_reports_missing_table(spark, tmp_path, capsys):
    assert (
        corpus_pipeline.main(
            ["--data", str(tmp_path), "--output", str(tmp_path / "out")]
        )
        == 1
    )
    assert "no documents table" in capsys.readouterr().err


def test_decontamination_drops_only_bm25_candidates(spark, tmp_path, monkeypatch):
    rng = Random(1)
    item = random_text(rng, 30)
    folder = write_tables(spark, tmp_path, benchmark=[(0, item)])
    docs = small_table(
        spark,
        [(0, f"{random_text(rng, 99)} {item}"), (1, random_text(rng, 99))],
        "doc_id long, text string",
    )
    assert [
        row.doc_id
        for row in corpus_pipeline.decontaminate(spark, docs, folder).collect()
    ] == [1]

    def build_with_downscaled_impacts(
        terms, entries, impacts, original_build=BlockMaxIndex.of
    ):
        return original_build(terms, entries, impacts / 1e6)

    monkeypatch.setattr(BlockMaxIndex, "of", build_with_downscaled_impacts)
    assert corpus_pipeline.decontaminate(spark, docs, folder).count() == 2
