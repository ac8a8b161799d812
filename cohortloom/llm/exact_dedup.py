"""Exact deduplication by deterministic block naming, using only DataFrame functions.

Texts are split into fixed-size blocks, and the distinct blocks are sorted and assigned integer IDs (``name``). Adjacent
IDs are then paired and each pair gets an ID, repeating until each text is reduced to a single ID. IDs are assigned by
comparing contents, so two texts share an identity if and only if they are equal, regardless of hash collisions. A text
containing a globally unique block cannot have a duplicate and is pruned after the first sort.

Comparison ignores ASCII whitespace and treats null text as empty. Each duplicate group keeps the longest original text,
breaking ties by smallest ``doc_id``, nulls last. Rows with the same ``doc_id`` and text count as one document.
"""

import itertools
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortloom.llm.documents import (
    KEY,
    WHITE_SPACE,
    select_keyed_texts,
    exclude_by_key,
)
from cohortloom.operators.salting import find_hot_keys, salted_join
from cohortloom.storage.folders import materialize, scratch_scope

BLOCK_BYTES = 2048
_IDENTITY_KEY = ["level", "name"]


def find_exact_duplicates(
    documents: DataFrame, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Return one row per document: ``doc_id``, ``keep_id``, ``group_size``, ``kept``, ``text_sha256`` and ``KEY``.

    ``text_sha256`` is the digest of the text with whitespace removed. It is informational and not used for matching.
    """
    texts = select_keyed_texts(documents)
    with scratch_scope() as persist_result:
        groups = persist_result(_build_duplicate_groups(texts, block_bytes))
    return (
        texts.select(
            *KEY, "doc_id", F.sha2(_remove_whitespace(), 256).alias("text_sha256")
        )
        .distinct()
        .join(groups, KEY, "left")
        .select(
            "doc_id",
            F.when(F.col("kept").isNull(), F.col("doc_id"))
            .otherwise(F.col("keep_id"))
            .alias("keep_id"),
            F.coalesce("group_size", F.lit(1)).alias("group_size"),
            F.coalesce("kept", F.lit(True)).alias("kept"),
            "text_sha256",
            *KEY,
        )
    )


def drop_exact_duplicates(
    documents: DataFrame, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Keep one row from each group of exact duplicates, preserving all columns."""
    with scratch_scope() as persist_result:
        duplicates = persist_result(
            _build_duplicate_groups(select_keyed_texts(documents), block_bytes).where(
                ~F.col("kept")
            )
        )
    return exclude_by_key(documents, duplicates, once=True)


def _remove_whitespace() -> Column:
    return reduce(
        lambda text, char: F.replace(text, F.lit(char)), WHITE_SPACE, F.col("text")
    ).cast("binary")


def _split_into_blocks(texts: DataFrame, block_bytes: int) -> DataFrame:
    """Split texts into blocks of ``content``, indexed by ``place`` up to ``last``. Empty text yields one empty block."""
    last_index = F.floor(
        F.greatest(F.length("bytes") - 1, F.lit(0)) / block_bytes
    ).cast("int")
    content = F.substring("bytes", F.col("place") * block_bytes + 1, F.lit(block_bytes))
    return (
        texts.select(
            *KEY,
            "doc_id",
            F.length("text").alias("length"),
            _remove_whitespace().alias("bytes"),
        )
        .withColumn("place", F.explode(F.sequence(F.lit(0), last_index)))
        .select(
            *KEY,
            "doc_id",
            "length",
            last_index.alias("last"),
            "place",
            content.alias("content"),
        )
    )


def _assign_content_ids(contents: DataFrame) -> DataFrame:
    """Assign each distinct ``content`` a deterministic ID (``name``) that is independent of partitioning.

    Contents are sorted by a 32-bit hash and then by value. The ID combines the hash with the rank within that hash,
    so contents with colliding hashes still get distinct IDs.
    """
    rank = F.row_number().over(Window.partitionBy(F.hash("content")).orderBy("content"))
    return contents.withColumn(
        "name", F.shiftleft(F.hash("content").cast("long"), 32) + rank
    )


def _compute_text_identities(texts: DataFrame, block_bytes: int) -> DataFrame:
    """Reduce each candidate duplicate to a single ID, and return that ``name`` with the ``level`` that produced it."""
    # A block that occurs once needs no ID. Its group has one row, so min() recovers the key of its document.
    block_counts = materialize(
        _split_into_blocks(texts, block_bytes)
        .groupBy("content")
        .agg(
            F.count("*").alias("count"),
            *[F.min(column).alias(column) for column in KEY],
        )
        .withColumn("content", F.when(F.col("count") > 1, F.col("content")))
    )
    unique_doc_keys = block_counts.where(F.col("count") == 1).select(*KEY)
    blocks = _split_into_blocks(texts.join(unique_doc_keys, KEY, "anti"), block_bytes)
    contents = block_counts.where(F.col("count") > 1)
    doc_cols = [*KEY, "doc_id", "length"]
    resolved = []
    for level in itertools.count():
        content_ids = _assign_content_ids(contents.select("content"))
        block_ids = materialize(
            salted_join(
                blocks, content_ids, ["content"], find_hot_keys(contents, ["content"])
            ).drop("content")
        )
        resolved.append(
            block_ids.where(F.col("last") == 0).select(
                *doc_cols, F.lit(level).alias("level"), "name"
            )
        )
        unresolved = block_ids.where(F.col("last") > 0)
        if unresolved.isEmpty():
            return reduce(DataFrame.union, resolved).distinct()
        child_ids = [
            F.max(F.when(F.col("place") % 2 == side, F.col("name"))) for side in (0, 1)
        ]
        parent_indices = [
            F.shiftright(column, 1).alias(column) for column in ("last", "place")
        ]
        blocks = materialize(
            unresolved.groupBy(*doc_cols, *parent_indices).agg(
                F.array(*child_ids).alias("content")
            )
        )
        contents = blocks.groupBy("content").count()


def _build_duplicate_groups(texts: DataFrame, block_bytes: int) -> DataFrame:
    """Return ``keep_id``, ``group_size`` and ``kept`` for each document that has an exact duplicate."""
    identities = materialize(_compute_text_identities(texts, block_bytes))
    sort_key = F.struct((-F.col("length")).alias("brevity"), *KEY, "doc_id")
    groups = materialize(
        identities.groupBy(*_IDENTITY_KEY)
        .agg(F.min(sort_key).alias("keeper"), F.count("*").alias("group_size"))
        .where(F.col("group_size") > 1)
    )
    return salted_join(
        identities,
        groups,
        _IDENTITY_KEY,
        find_hot_keys(groups, _IDENTITY_KEY, "group_size"),
    ).select(
        *KEY,
        F.col("keeper.doc_id").alias("keep_id"),
        "group_size",
        (sort_key == F.col("keeper")).alias("kept"),
    )
