"""Match uploads to brand names."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortloom.operators.running import before, with_running_aggregates
from cohortloom.operators.salting import balanced_join, is_broadcastable
from cohortloom.storage.folders import materialize

_ANCHOR_LENGTHS = (32, 16, 8, 4, 2, 1)


def _anchor(name: Column) -> Column:
    """Return the name's longest prefix whose length is in ``_ANCHOR_LENGTHS``, or null for an empty name."""
    return F.coalesce(
        *[
            F.when(F.length(name) >= size, F.substring(name, 1, size))
            for size in _ANCHOR_LENGTHS
        ]
    )


def _candidate_anchors(text: Column) -> Column:
    """Return the distinct substrings of ``text`` that could be a name's anchor."""
    substrings = F.transform(
        F.sequence(F.lit(1), F.length(text)),
        lambda start: F.array(
            *[F.substring(text, start, size) for size in _ANCHOR_LENGTHS]
        ),
    )
    return F.array_distinct(F.flatten(substrings))


def match_uploads(names: DataFrame, uploads: DataFrame) -> DataFrame:
    """Join each row of ``names`` to the uploads whose brand list contains its ``brand_name``.

    The list is concatenated with ", " and searched for a literal substring, so "Acme" also matches "Acme Kids". Adds
    ``upload_seq``, ``uploaded_at``, the ``url`` of the first attachment, and ``exact_match``, which is true if a list
    entry equals the name.

    Comparing every name with every list would need a nested loop join. A list can only contain a name if it contains
    the name's anchor (prefix), so an equi-join on anchors finds all candidates for the full substring check. A small
    ``names`` table is broadcast. A larger one is matched against the distinct lists, then joined back to the uploads
    with a salted join.
    """
    branded = uploads.withColumn("brand_list", F.array_join("brands", ", ")).where(
        F.col("brand_list") != ""
    )

    def join_on_substring(brand_lists: DataFrame, brand_names: DataFrame) -> DataFrame:
        return (
            brand_lists.withColumn(
                "anchor", F.explode(_candidate_anchors(F.col("brand_list")))
            )
            .join(
                brand_names.withColumn("anchor", _anchor(F.col("brand_name"))), "anchor"
            )
            .where(F.col("brand_list").contains(F.col("brand_name")))
        )

    if is_broadcastable(names):
        pairs = join_on_substring(branded, F.broadcast(names))
    else:
        matches = materialize(
            join_on_substring(branded.select("brand_list").distinct(), names)
        )
        pairs = balanced_join(branded, matches, ["brand_list"])
    return pairs.select(
        *names.columns,
        "upload_seq",
        "uploaded_at",
        F.get("attachments", 0)["url"].alias("url"),
        F.coalesce(F.array_contains("brands", F.col("brand_name")), F.lit(False)).alias(
            "exact_match"
        ),
    )


def equivalent_names(names: DataFrame, uploads: DataFrame) -> DataFrame:
    """Map each distinct matched ``brand_name`` to ``least_name``, the smallest name that matches the same uploads.

    Upload sets are fingerprinted with two sums of 64-bit hashes, so no set has to be collected.
    """
    hash_sums = [
        F.sum(F.xxhash64(F.lit(seed), "upload_seq").cast("decimal(20,0)"))
        for seed in range(2)
    ]
    fingerprints = (
        match_uploads(names, uploads)
        .groupBy("brand_name")
        .agg(F.struct(*hash_sums).alias("selection"))
    )
    return fingerprints.select(
        "brand_name",
        F.min("brand_name").over(Window.partitionBy("selection")).alias("least_name"),
    )


def list_brand_uploads(brands: DataFrame, uploads: DataFrame) -> DataFrame:
    """Return each brand's uploads with their 1-based ``position`` in ``upload_seq`` order."""
    matched = match_uploads(brands, uploads).select(
        "brand_id", "upload_seq", "url", "exact_match"
    )
    ranked = with_running_aggregates(
        matched, ["brand_id"], ["upload_seq"], earlier=before(F.sum, F.lit(1))
    )
    return ranked.select(
        "brand_id",
        "upload_seq",
        (F.col("earlier") + 1).alias("position"),
        "url",
        "exact_match",
    )
