"""Tests for Arrow batch size limits and rebatching on group boundaries."""

import pyarrow as pa
import pytest

from tests.support import session_settings
from tillbook.llm.arrays import rebatch_by_key
from tillbook.llm.batches import BATCH_BYTES, map_batches


@pytest.mark.parametrize("chosen", [None, 500_000])
def test_batch_size_uses_default_unless_set_in_session(spark, chosen):
    def get_batch_sizes(batches):
        return (pa.record_batch({"size": [batch.nbytes]}) for batch in batches)

    texts_df = spark.range(1500, numPartitions=1).selectExpr(
        "repeat(id % 9, 10000) AS text"
    )
    with session_settings(
        spark, {"spark.sql.execution.arrow.maxBytesPerBatch": chosen}
    ):
        (max_batch_bytes,) = max(
            map_batches(texts_df, get_batch_sizes, "size long").collect()
        )
    assert max_batch_bytes == pytest.approx(chosen or BATCH_BYTES, rel=0.03)


def test_rebatch_by_key_does_not_split_groups():
    batches = [
        pa.record_batch({"key": list(keys)}) for keys in ("aab", "bb", "bcd", "d")
    ]
    rebatched = [
        "".join(batch["key"].to_pylist()) for batch in rebatch_by_key(batches, "key")
    ]
    assert rebatched == ["aa", "bbbbc", "dd"]
