"""Multi-hop all-to-all shuffle of packed records between blocks, with a message count proportional to corpus size.

In a direct shuffle, n senders each write n messages, which get smaller as n grows. With more than `fan_out` receivers,
a sender instead writes one message per range of receivers. A relay merges the messages from `fan_out` senders for one
range, about as much data as one sender's total output, and splits them into narrower ranges. This repeats until each
range is a single receiver.
"""

import itertools
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, floor

from shelfcast.llm.arrays import get_run_offsets
from shelfcast.llm.blocks import MAX_FAN_OUT

POST_SCHEMA = "sender bigint, receiver bigint, payload binary"

_ADDRESS = np.dtype([("sender", "<u4"), ("receiver", "<u4")])


@dataclass(frozen=True)
class Post:
    """A router that delivers NumPy records of dtype `record` in `hops` hops. Sender and receiver ids are zero-based."""

    record: np.dtype
    fan_out: int
    hops: int

    @classmethod
    def among(cls, count: int, record: np.dtype) -> "Post":
        """Create a router for `count` senders and `count` receivers, with the fewest hops that `MAX_FAN_OUT` allows."""
        hops = next(hops for hops in itertools.count(1) if MAX_FAN_OUT**hops >= count)
        return cls(
            record,
            next(fan_out for fan_out in itertools.count(1) if fan_out**hops >= count),
            hops,
        )

    def send(self, sender: int, receivers: np.ndarray, records: np.ndarray) -> pa.Table:
        """Serialize a sender's `records` into `POST_SCHEMA` messages. Records must be sorted ascending by receiver."""
        addresses = np.empty(len(records), _ADDRESS)
        addresses["sender"], addresses["receiver"] = sender, receivers
        return _pack_messages(
            sender, addresses, records, self.fan_out ** (self.hops - 1)
        )

    def forward(self, messages: DataFrame) -> DataFrame:
        """Route all messages through the relay hops, if any, so that each is addressed to a single `receiver`."""
        for remaining_hops in reversed(range(self.hops - 1)):
            relay_groups = messages.withColumn(
                "sender", floor(col("sender") / self.fan_out)
            ).groupBy("sender", "receiver")
            messages = relay_groups.applyInArrow(
                self._relay(self.fan_out**remaining_hops), POST_SCHEMA
            )
        return messages

    def open(self, messages: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        """Deserialize messages into addresses (original `sender` and final `receiver`) and their records."""
        decompressor = zstandard.ZstdDecompressor()
        addresses = []
        records = []
        for payload in messages["payload"].to_pylist():
            buffer = memoryview(decompressor.decompress(payload))
            records_offset = (
                len(buffer)
                // (_ADDRESS.itemsize + self.record.itemsize)
                * _ADDRESS.itemsize
            )
            addresses.append(buffer[:records_offset])
            records.append(buffer[records_offset:])
        return np.frombuffer(b"".join(addresses), _ADDRESS), np.frombuffer(
            b"".join(records), self.record
        )

    def _relay(self, stride: int) -> Callable[[pa.Table], pa.Table]:
        def relay_messages(messages: pa.Table) -> pa.Table:
            addresses, records = self.open(messages)
            order = np.argsort(addresses["receiver"], kind="stable")
            return _pack_messages(
                messages["sender"][0].as_py(), addresses[order], records[order], stride
            )

        return relay_messages


def _pack_messages(
    sender: int, addresses: np.ndarray, records: np.ndarray, stride: int
) -> pa.Table:
    """Build one message per range of `stride` receivers. Addresses are stored together up front so they compress well."""
    range_ids = addresses["receiver"].astype(np.int64) // stride
    compressor = zstandard.ZstdCompressor(level=1)
    offsets = get_run_offsets(range_ids)
    spans = itertools.starmap(slice, itertools.pairwise(offsets))
    payloads = [
        compressor.compress(addresses[span].tobytes() + records[span].tobytes())
        for span in spans
    ]
    senders = np.full(len(payloads), sender)
    return pa.table(
        {
            "sender": senders,
            "receiver": range_ids[offsets[:-1]],
            "payload": pa.array(payloads, pa.binary()),
        }
    )
