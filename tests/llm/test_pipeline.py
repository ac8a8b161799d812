"""Test each corpus pipeline stage on sample documents with injected bad records."""

import pandas as pd

import corpus_pipeline
from cohortloom.storage.folders import materialize
from tests.llm.corpus import replace_random_words, edge_case_rows, table


def collect_doc_ids(documents) -> list[int | None]:
    return [row.doc_id for row in documents.select("doc_id").collect()]


def test_each_stage_drops_only_its_injected_document(spark, medium_dir):
    samples, labels, items = (
        pd.read_parquet(f"{medium_dir}/{name}.parquet")
        for name in ("documents", "labels", "benchmark")
    )
    words = " ".join(samples.merge(labels).query("quality == 1")["text"]).split(" ")
    # Synthetic texts: taking every 53rd word of high-quality prose keeps its style without creating duplicates.
    clean_texts = [" ".join(words[offset::53][:300]) for offset in range(30)]
    injected_by_stage = {
        "quality": (100, "BUY!! NOW!! " * 100),
        "exact_dedup": (101, clean_texts[0].replace(" ", "", 3)),
        "near_dedup": (102, replace_random_words(clean_texts[1], 0, 2)),
        "decontamination": (103, " ".join([*words[40::53][:300], items["text"][2]])),
    }
    rows = [*enumerate(clean_texts), *injected_by_stage.values()]
    documents = table(spark, rows, source=["ab"[doc_id % 2] for doc_id, _ in rows])
    *filter_stages, (_, mix_stage) = corpus_pipeline.STAGES
    for name, stage in filter_stages:
        filtered = materialize(stage(spark, documents, medium_dir))
        assert filtered.dtypes == documents.dtypes
        assert sorted(
            [*collect_doc_ids(filtered), injected_by_stage[name][0]]
        ) == sorted(collect_doc_ids(documents))
        documents = filtered
    mixed_ids = collect_doc_ids(mix_stage(spark, documents, medium_dir))
    assert (
        all(mixed_ids.count(doc_id) == 2 for doc_id in range(0, 30, 2))
        and 44 <= len(mixed_ids) <= 46
    )


def test_every_stage_handles_edge_case_rows(spark, small_dir):
    documents = table(spark, edge_case_rows(), source=[None] * len(edge_case_rows()))
    for _, stage in corpus_pipeline.STAGES:
        result = stage(spark, documents, small_dir)
        assert result.columns[: len(documents.columns)] == documents.columns
        assert set(collect_doc_ids(result)) <= set(collect_doc_ids(documents))


def test_empty_input_returns_no_rows(spark, small_dir, tmp_path):
    for name in ("documents", "labels", "benchmark"):
        spark.read.parquet(f"{small_dir}/{name}.parquet").limit(0).write.parquet(
            str(tmp_path / f"{name}.parquet")
        )
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
