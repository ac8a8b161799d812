"""Cluster texts that share join keys into verified near-duplicate components without enumerating all pairs.

1. Join texts on their keys. Identical texts count as one, so exact duplicates cause no collisions.
2. Merge overlapping candidate buckets into cells, so each text is shuffled a few times rather than once per key.
3. Link each cell in bounded-size blocks. Each block yields a spanning forest; the forests give connected components.
4. In cells with multiple blocks, compare the outliers (texts outside the largest component) against every block.

Any two texts that share a key end up either connected or verified as dissimilar, regardless of group size. The cost is
linear in the size of a near-duplicate group, and quadratic only in the texts that collide with it but are not members.
"""

import functools
from typing import Protocol

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortloom.llm.documents import digest
from cohortloom.llm.linking import SimilarityConfig, link_blocks
from cohortloom.llm.postings import Postings, find_colliding_postings
from cohortloom.operators.components import connected_components
from cohortloom.operators.salting import find_hot_keys, salted_join
from cohortloom.session import shuffle_partitions
from cohortloom.storage.folders import materialize, scratch_scope

# Target number of texts per block. Blocks hold fewer when texts are larger than ``_BYTES_PER_TEXT``.
BLOCK_TEXTS = 512
_BYTES_PER_TEXT = 4096


class JoinKeyScheme(Protocol):
    """A strategy for generating join keys so that similar texts share at least one."""

    similarity: SimilarityConfig

    def keys(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the 64-bit join keys and the index of the text each key belongs to."""

    def spare_keys(self, key: Column) -> Column:
        """Return how many keys can be pruned: among keys with this same result, similar texts share more than that."""


def find_similarity_components(
    texts: DataFrame,
    scheme: JoinKeyScheme,
    expected_keys: float,
    texts_per_block: int = BLOCK_TEXTS,
) -> DataFrame:
    """Return the ``digest`` and ``component`` of each distinct ``text`` that has a near duplicate."""
    hashed_texts = texts.select(F.xxhash64("text").alias("owner"), "text")
    with scratch_scope() as persist_result:
        # ``owner`` is a compact surrogate key. On a hash collision, both texts simply go to the cells of either one.
        members = materialize(
            hashed_texts.groupBy("owner")
            .agg(F.collect_set("text").alias("texts"))
            .join(
                _assign_candidate_buckets(hashed_texts, scheme, expected_keys), "owner"
            )
            .select("cells", F.explode("texts").alias("text"))
            .select(F.explode("cells").alias("cell"), digest().alias("label"), "text")
            .withColumn(
                "load", F.greatest(F.octet_length("text"), F.lit(_BYTES_PER_TEXT))
            )
        )
        return persist_result(
            _link_similar_members(
                members, scheme.similarity, texts_per_block * _BYTES_PER_TEXT
            ).toDF("digest", "component")
        )


def _assign_candidate_buckets(
    hashed_texts: DataFrame, scheme: JoinKeyScheme, expected_keys: float
) -> DataFrame:
    """Assign ``cells`` to each ``owner`` so that owners with colliding join keys share a cell."""

    def build_postings(batch: pa.RecordBatch) -> Postings:
        keys, row_indices = scheme.keys(batch["text"])
        return {
            "key": keys.view(np.int64),
            "owner": batch["owner"].to_numpy()[row_indices],
        }

    with scratch_scope() as persist_result:
        postings = materialize(
            find_colliding_postings(
                hashed_texts, build_postings, "key long, owner long", expected_keys
            ).distinct()
        )
        buckets = materialize(
            postings.groupBy("key").agg(
                F.count("*").alias("count"), F.min("owner").alias("pivot")
            )
        )
        # All texts use the same key ordering, so the rarest key shared by two similar texts is pruned from neither.
        keys_by_frequency = F.sort_array(
            F.collect_list(F.struct("count", "key", "pivot")), asc=False
        )
        required_pivots = F.array_distinct(
            F.slice(F.col("keys.pivot"), F.col("spare") + 1, F.array_size("keys"))
        )
        pivots = materialize(
            salted_join(postings, buckets, ["key"], find_hot_keys(buckets, ["key"]))
            .groupBy("owner", scheme.spare_keys(F.col("key")).alias("spare"))
            .agg(keys_by_frequency.alias("keys"))
            .select("owner", required_pivots.alias("pivots"))
            .select(
                "owner",
                F.array_min("pivots").alias("least"),
                F.explode("pivots").alias("pivot"),
            )
        )
        pivot_cells = materialize(
            pivots.groupBy("pivot")
            .agg(F.min("least").alias("cell"), F.count("*").alias("count"))
            .where("count > 1")
        )
        assignments = salted_join(
            pivots, pivot_cells, ["pivot"], find_hot_keys(pivot_cells, ["pivot"])
        )
        return persist_result(
            assignments.groupBy("owner").agg(F.collect_set("cell").alias("cells"))
        )


def _link_similar_members(
    members: DataFrame, similarity: SimilarityConfig, block_bytes: int
) -> DataFrame:
    """Link similar members within each cell and return the connected components of their labels."""

    def find_edges(df: DataFrame) -> DataFrame:
        blocks = df.select(F.explode("places").alias("block"), "label", "text")
        return (
            blocks.repartition(shuffle_partitions(df.sparkSession), "block")
            .sortWithinPartitions("block")
            .mapInArrow(
                functools.partial(link_blocks, similarity=similarity),
                "left binary, right binary",
            )
        )

    def hash_to_block(count_column: str, seed: int = 0) -> Column:
        return F.pmod(F.xxhash64(F.lit(seed), "text"), F.col(count_column))

    n_blocks = F.ceil(F.sum("load") / block_bytes)
    large_cells = materialize(
        members.groupBy("cell")
        .agg(n_blocks.alias("blocks"), F.count("*").alias("count"))
        .where("blocks > 1")
    )
    hot_keys = find_hot_keys(large_cells, ["cell"])
    # Assign each member to two blocks so that the overlap connects the blocks of a cell.
    block_ids = F.array_distinct(
        F.array(*[F.xxhash64("cell", hash_to_block("blocks", seed)) for seed in (0, 1)])
    )
    assignments = salted_join(
        members, large_cells, ["cell"], hot_keys, "left"
    ).withColumn("places", block_ids)
    components = connected_components(find_edges(assignments))
    if large_cells.isEmpty():
        return components

    labelled = materialize(
        salted_join(members, large_cells, ["cell"], hot_keys)
        .join(components.toDF("label", "component"), "label", "left")
        .select(
            "cell",
            "blocks",
            "load",
            F.coalesce("component", "label").alias("label"),
            "text",
        )
    )
    cells_with_outliers = (
        labelled.groupBy("cell", "label")
        .agg(F.sum("load").alias("load"))
        .groupBy("cell")
        .agg(
            F.max(F.struct("load", "label"))["label"].alias("main"),
            F.ceil((F.sum("load") - F.max("load")) / block_bytes).alias("stray_blocks"),
        )
        .where("stray_blocks > 0")
    )

    def block_indices(count_column: str) -> Column:
        return F.sequence(F.lit(0), F.col(count_column) - 1)

    member_tiles = F.transform(
        block_indices("stray_blocks"),
        lambda block: F.xxhash64("cell", block, hash_to_block("blocks")),
    )
    outlier_tiles = F.transform(
        block_indices("blocks"),
        lambda block: F.xxhash64("cell", hash_to_block("stray_blocks"), block),
    )
    tiles = F.when(F.col("label") == F.col("main"), member_tiles).otherwise(
        F.array_union(member_tiles, outlier_tiles)
    )
    outlier_edges = find_edges(
        salted_join(labelled, cells_with_outliers, ["cell"], hot_keys).withColumn(
            "places", tiles
        )
    )
    return connected_components(outlier_edges.union(components))
