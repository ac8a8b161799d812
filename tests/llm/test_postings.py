"""Tests for posting key collision detection, compared with the result of a simple group-by."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from cohortloom.llm.arrays import mix64
from cohortloom.llm.postings import find_colliding_postings
from tests.comparing import largest_task_share
from tests.llm.corpus import collect_tuples


@pytest.mark.parametrize("expected_postings", [1e4, 1e12])
def test_returns_exactly_the_colliding_postings_without_hot_key_skew(
    unassisted, expected_postings
):
    # A third of the rows have key 0, a third share a key with one other owner, and the rest are duplicate
    # postings from a single owner.
    number = F.expr(
        "case id % 3 when 0 then 0 when 1 then id % 3000 else id % 3000 + 9000 end"
    ).alias("number")
    owner = F.expr("if(id % 3 = 2, id % 3000, id)").alias("owner")
    texts_df = unassisted.range(6000, numPartitions=12).select(
        number, owner, F.lit("").alias("text")
    )

    def build_postings(batch):
        keys = mix64(batch["number"].to_numpy().astype(np.uint64))
        return {"key": keys.view(np.int64), "owner": batch["owner"].to_numpy()}

    collisions_df = find_colliding_postings(
        texts_df, build_postings, "key long, owner long", expected_postings
    )
    assert set(collect_tuples(collisions_df, "owner")) == {
        (owner,) for owner in range(6000) if owner % 3 < 2
    }
    assert largest_task_share(collisions_df) < 0.3
