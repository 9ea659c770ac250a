"""Copies of messages are dropped without moving the messages that come once."""

from rowtide.catalog import TOPIC_RECORD_SCHEMA
from rowtide.sources.topics import distinct_positions, each_position_once


def test_only_copied_messages_are_moved(spark):
    # made-up messages: offsets 7 and 40,000 come again, and so does one without an offset
    places = [*range(50), 7, 40_000, 40_000, None, None]
    rows = [(None, f"message {o}".encode(), "shop.inventory.orders", 0, o, None) for o in places]
    records = spark.createDataFrame(rows, TOPIC_RECORD_SCHEMA).coalesce(1)
    found = [r["offset"] for r in each_position_once(records).collect()]
    once = [o for o in range(50) if o != 7]
    assert found[:len(once)] == once
    assert sorted(found[len(once):], key=str) == [40_000, 7, None]
    assert each_position_once(records).exceptAll(distinct_positions(records)).isEmpty()
