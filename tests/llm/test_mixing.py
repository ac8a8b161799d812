"""Test source mixing against hand-computed targets and the guarantees of systematic sampling."""

import random
from collections import Counter

import pytest

from cohortloom.llm.mixing import (
    apply_mix_plan,
    weight_by_name,
    plan_mix,
    weight_round_robin,
)
from tests.llm.corpus import edge_case_rows, table, collect_tuples


def make_corpus(spark, sizes_by_source: dict[str | None, list[int]]):
    doc_specs = [
        (source, size) for source, sizes in sizes_by_source.items() for size in sizes
    ]
    rows = [(doc_id, "w\t" * size) for doc_id, (_, size) in enumerate(doc_specs)]
    return table(spark, rows, source=[source for source, _ in doc_specs])


def test_excess_from_capped_sources_is_redistributed_iteratively(spark):
    # Weights in source order: "" 3, "B" 1, "a" 2, "é" 3, null 1. Of 600 words, "" gets 20 and "é" none, so "a" hits its cap.
    documents = make_corpus(
        spark, {"a": [120], None: [100, 20], "": [10], "B": [150], "é": [0]}
    )
    plan = plan_mix(documents, weight_round_robin([3, 1, 2]), 1.5, 2)
    targets = {row.source: (row.source_size, row.target) for row in plan.collect()}
    assert targets == {
        "": (10, 20),
        "B": (150, 170),
        "a": (120, 240),
        "é": (0, 0),
        None: (120, 170),
    }


def test_each_source_is_within_one_document_of_target_regardless_of_partitioning(spark):
    rng = random.Random(0)
    sizes = {
        name: [int(rng.lognormvariate(3, 1)) for _ in range(n)]
        for name, n in zip("habz", (3000, 900, 40, 50))
    }
    documents = make_corpus(spark, sizes)
    weights = weight_by_name({"h": 1, "a": 1, "b": 5})
    plan = plan_mix(documents, weights, 0.7, 2)
    for source, rows in plan.toPandas().groupby("source"):
        rate = rows["target"].iloc[0] / sum(sizes[source])
        assert abs(rows["taken"].sum() - rows["target"].iloc[0]) < max(sizes[source])
        assert (
            abs(rows["copies"].sum() - rate * len(rows)) < 1
            and (abs(rows["copies"] - rate) < 1).all()
        )
        assert rate == pytest.approx({"b": 2, "z": 0}.get(source, rate))
    assert collect_tuples(
        plan_mix(documents.repartition(7), weights, 0.7, 2), "*"
    ) == collect_tuples(plan, "*")


def test_edge_case_rows_are_emitted_as_planned(spark):
    rows = edge_case_rows()
    sources = [None if doc_id == 9006 else "s" for doc_id, _ in rows]
    documents = table(spark, rows, source=sources, copy=["x"] * len(rows))
    plan = plan_mix(documents, weight_round_robin([1]), 2, 2)
    assert dict(
        collect_tuples(plan.where("doc_id between 9001 and 9004"), "doc_id", "taken")
    ) == {9001: 0, 9002: 0, 9003: 0, 9004: 60_000}
    mix = apply_mix_plan(documents, plan)
    assert mix.columns == documents.columns
    assert Counter(collect_tuples(mix, "doc_id", "text")) == Counter(rows * 2)
    assert collect_tuples(mix.where("doc_id = 9005"), "copy") == [
        (0,),
        (1,),
        (2,),
        (3,),
    ]


def test_empty_input_returns_empty_mix(spark):
    empty_df = table(spark, [], source=[])
    assert (
        apply_mix_plan(
            empty_df, plan_mix(empty_df, weight_round_robin([3, 1, 2]), 1.5, 2)
        ).count()
        == 0
    )
