"""Expand sets into member pairs for pairwise reports."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortloom.session import shuffle_partitions

TILE_SIZE = 256


def member_pairs(
    sets: DataFrame, members_col: str, tile_size: int = TILE_SIZE
) -> DataFrame:
    """Return one row per set and member pair, with ``left`` < ``right``. The ``members_col`` array must be sorted.

    Callers first aggregate rows with the same set, so the cost depends on the number of distinct sets rather than
    the number of source rows. A set of k members produces k(k-1)/2 rows, so the array is tiny compared with the
    output; pairs are generated in square tiles that are repartitioned across the cluster.
    """
    other_cols = [name for name in sets.columns if name != members_col]
    size = F.array_size(members_col)
    step = F.lit(tile_size)
    tiles = (
        sets.where(size > 1)
        .withColumn("_row", F.explode(F.sequence(F.lit(1), size, step)))
        .withColumn("_column", F.explode(F.sequence("_row", size, step)))
        .select(
            *other_cols,
            F.slice(members_col, "_row", step).alias("left"),
            F.slice(members_col, "_column", step).alias("right")
        )
    )
    return (
        tiles.repartition(shuffle_partitions(sets.sparkSession))
        .withColumn("left", F.explode("left"))
        .withColumn("right", F.explode("right"))
        .where(F.col("left") < F.col("right"))
    )
