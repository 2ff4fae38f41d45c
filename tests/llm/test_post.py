"""Test all-to-all record exchange between blocks with multi-hop routing."""

import numpy as np
import pyarrow as pa
import pytest

from shelfcast.llm import post
from shelfcast.llm.post import POST_SCHEMA, Post


@pytest.mark.parametrize(("count", "hops"), [(1, 1), (4, 1), (16, 2), (58, 3)])
def test_delivers_records_exactly_once_with_linear_message_count(
    spark, monkeypatch, count, hops
):
    monkeypatch.setattr(post, "MAX_FAN_OUT", 4)
    router = Post.among(count, np.dtype(np.int64))

    def send_to_all_blocks(group: pa.Table) -> pa.Table:
        sender = group["id"][0].as_py()
        return router.send(sender, np.arange(count), 1000 * sender + np.arange(count))

    sent_df = (
        spark.range(count).groupBy("id").applyInArrow(send_to_all_blocks, POST_SCHEMA)
    )
    delivered = router.forward(sent_df).toArrow()
    assert router.hops == hops and max(sent_df.count(), len(delivered)) <= 4 * count
    for receiver in range(count):
        addresses, records = router.open(
            delivered.filter(delivered["receiver"].to_numpy() == receiver)
        )
        expected = [
            ((sender, receiver), 1000 * sender + receiver) for sender in range(count)
        ]
        assert sorted(zip(addresses.tolist(), records.tolist())) == expected
