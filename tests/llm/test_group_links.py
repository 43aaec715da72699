"""Tests that large groups yield exact connected components, at linear cost for duplicates."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import reference_components, table
from tillbook.llm.group_links import link_within_groups

NUM_MEMBERS = 600
GRAPH_TOPOLOGIES = {
    "copies": lambda a, b: (a >= 0) & (b >= 0),
    "copies after an outlier": lambda a, b: (a > 0) & (b > 0),
    "a star around a late member": lambda a, b: (a == 500) | (b == 500),
    "a chain": lambda a, b: abs(a - b) == 1,
    "three kinds of copies": lambda a, b: a % 3 == b % 3,
}


@pytest.mark.parametrize("shape", GRAPH_TOPOLOGIES)
def test_multi_block_group_matches_reference_components(spark, shape):
    has_edge = GRAPH_TOPOLOGIES[shape]
    rows_processed = spark.sparkContext.accumulator(0)

    def build_comparator(payloads):
        rows_processed.add(len(payloads))
        values = payloads.cast("int64").to_numpy()
        return lambda index, candidate_indices: has_edge(
            values[index], values[candidate_indices]
        )

    payloads_df = table(
        spark, "id long, payload string", [(n, str(n)) for n in range(NUM_MEMBERS)]
    )
    members_df = payloads_df.select(
        F.lit(1).cast("long").alias("group"), "id", F.lit(10_000).alias("bytes")
    )
    edges = link_within_groups(
        members_df, payloads_df, build_comparator, block_bytes=300_000
    ).collect()
    reference_edges = np.argwhere(
        has_edge(*np.indices((NUM_MEMBERS, NUM_MEMBERS)))
    ).tolist()
    assert reference_components(range(NUM_MEMBERS), edges) == reference_components(
        range(NUM_MEMBERS), reference_edges
    )
    if shape in list(GRAPH_TOPOLOGIES)[:3]:
        assert rows_processed.value < 4 * NUM_MEMBERS
