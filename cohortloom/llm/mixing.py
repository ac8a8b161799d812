"""Mix sources to target weights using systematic sampling.

Each source gets a target word count, and all its documents get the same expected number of copies: target / source
size. The cumulative sum of expected copies within a source is shifted by one random offset, and a document is sampled
once for each integer its interval crosses. Documents are sorted by size, so the sample is also stratified by size, and
each source deviates from its target by less than the size of its largest document.

Null text counts as zero words. A null source is treated as a separate source and sorts last. Duplicate rows are sampled
individually. A source with no words has a target of 0, and an empty input produces an empty mix.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortloom.llm.documents import (
    KEY,
    WORD_PATTERN,
    key_columns,
    deduplicate_by_key,
    text_or_empty,
)
from cohortloom.operators.running import after, before, with_running_aggregates
from cohortloom.operators.salting import balanced_join
from cohortloom.storage.folders import materialize, scratch_scope

# Adds a ``weight`` column to a materialized DataFrame with one row per ``source``.
Weighting = Callable[[DataFrame], DataFrame]

# Sum expected copies as decimals so that the sample does not depend on partitioning.
_COPIES, _OFFSET_STEPS = "decimal(20, 12)", 10**12
_MIN_SLICE_ROWS = 250


def weight_by_name(weights: Mapping[str | None, float]) -> Weighting:
    """Assign weights by source name. Unlisted sources get a weight of 0."""
    weight_cases = [
        F.when(F.col("source").eqNullSafe(name), float(weight))
        for name, weight in weights.items()
    ]
    return lambda sources: sources.withColumn(
        "weight", F.coalesce(*weight_cases, F.lit(0.0))
    )


def weight_round_robin(weights: Sequence[float]) -> Weighting:
    """Assign weights round-robin to sources sorted by name."""

    def assign_weights(sources: DataFrame) -> DataFrame:
        ranked = with_running_aggregates(
            sources,
            ["corpus"],
            ["stratum"],
            is_stored=True,
            rank=before(F.sum, F.lit(1)),
        )
        weight_index = (F.col("rank") % len(weights)).cast("int")
        return ranked.select(
            *sources.columns,
            F.lit(list(map(float, weights)))[weight_index].alias("weight")
        )

    return assign_weights


def plan_mix(
    documents: DataFrame,
    weighting: Weighting,
    scale: float,
    max_copies: int,
    seed: int = 0,
) -> DataFrame:
    """Compute the number of ``copies`` of each row for a mix with ``scale`` times the corpus word count.

    Each source's ``target`` is capped at ``max_copies`` times its ``source_size``; any excess is reallocated by weight.
    The result also includes ``KEY``, ``doc_id``, ``source``, ``size`` (row word count) and ``taken`` (words sampled).
    """
    stratum = F.coalesce(F.concat(F.lit("0"), "source"), F.lit("1")).alias("stratum")
    word_count = (
        F.regexp_count(text_or_empty(), F.lit(WORD_PATTERN)).cast("long").alias("size")
    )
    with scratch_scope() as persist_result:
        rows = materialize(
            documents.select(*key_columns(), "doc_id", "source", stratum, word_count)
        )
        sources = materialize(
            rows.groupBy("stratum", "source")
            .agg(F.sum("size").alias("source_size"))
            .withColumn("corpus", F.lit(0))
        )
        sampling_rates = _with_targets(weighting(sources), scale, max_copies).select(
            "stratum",
            "source_size",
            "target",
            F.zeroifnull(F.try_divide("target", "source_size"))
            .cast(_COPIES)
            .alias("expected"),
        )
        with_rates = balanced_join(rows, materialize(sampling_rates), ["stratum"])
        cumulative = with_running_aggregates(
            with_rates,
            ["stratum"],
            ["size", *KEY],
            min_slice_rows=_MIN_SLICE_ROWS,
            earlier=before(F.sum, "expected"),
        )
        offset = (
            F.pmod(F.xxhash64(F.lit(seed), "stratum"), F.lit(_OFFSET_STEPS))
            / _OFFSET_STEPS
        ).cast(_COPIES)
        start = F.col("earlier") + offset
        copies = (F.floor(start + F.col("expected")) - F.floor(start)).cast("int")
        sample_columns = (
            (copies * F.col("size")).alias("taken"),
            "source",
            copies.alias("copies"),
        )
        return persist_result(
            cumulative.select(
                "doc_id", "size", "source_size", "target", *sample_columns, *KEY
            )
        )


def _with_targets(sources: DataFrame, scale: float, max_copies: int) -> DataFrame:
    """Allocate the word budget by weight, subject to each source's cap (water-filling).

    Sources saturate in order of cap / weight. For each source, assuming all preceding sources are saturated gives a
    candidate number of words per unit of weight for the rest. The largest candidate is the correct rate.
    """
    cap = F.col("source_size") * max_copies
    weight = F.col("weight")
    cumulative = with_running_aggregates(
        sources.where(weight > 0).withColumn("full_at", cap / weight),
        ["corpus"],
        ["full_at", "stratum"],
        spent=before(F.sum, cap),
        later_weight=after(F.sum, weight),
    )
    budget = scale * (sources.agg(F.sum("source_size")).first()[0] or 0)
    rate = (
        cumulative.agg(
            F.max((budget - F.col("spent")) / (weight + F.col("later_weight")))
        ).first()[0]
        or 0.0
    )
    return sources.withColumn(
        "target", F.least(cap.cast("double"), F.greatest(weight, F.lit(0.0)) * rate)
    )


def apply_mix_plan(
    documents: DataFrame, plan: DataFrame, copy_column: str = "copy"
) -> DataFrame:
    """Replicate each row as planned, keeping all its columns and numbering the copies from 0 in ``copy_column``.

    An existing column with that name is overwritten. Rows with the same id, text and source use the first row's values.
    """
    join_keys = [*KEY, "_source"]
    source = F.xxhash64("source", F.col("source").isNull()).alias("_source")
    counts = (
        plan.where(F.col("copies") > 0)
        .groupBy(*KEY, source)
        .agg(F.sum("copies").cast("int").alias("copies"))
    )
    rows = deduplicate_by_key(
        documents.select(*key_columns(), source, F.struct("*").alias("row")), join_keys
    )
    exploded = rows.join(counts, join_keys).select(
        "row", F.explode(F.sequence(F.lit(0), F.col("copies") - 1)).alias("copy")
    )
    return exploded.select(
        F.col("row").withField(copy_column, F.col("copy")).alias("row")
    ).select("row.*")
