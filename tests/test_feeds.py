import json

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col

from plumeline.sinks.feeds import publish, to_kafka_records
from plumeline.sources.feeds import Feed, from_kafka_records, kafka_options
from plumeline.streaming.jobs import RunOptions
from plumeline.streaming.loaders import read_message_archive, start_archiver
from tests.rows import at, configured, values


@pytest.mark.parametrize(
    ("address", "feed"),
    [
        ("hdfs://cluster/feeds/status", Feed("hdfs://cluster/feeds/status")),
        (
            "text:/feeds/status?batch_limit=5",
            Feed("/feeds/status", "text", batch_limit=5),
        ),
        (
            "kafka://a:9092,b:9092/status?start=latest",
            Feed("status", "kafka", "a:9092,b:9092", only_new=True),
        ),
    ],
)
def test_parses_feed_addresses(address, feed):
    assert Feed.parse(address) == feed


@pytest.mark.parametrize(
    "address", ["kafka:///status", "/feeds?start=never", "/feeds?limit=1"]
)
def test_rejects_invalid_feed_addresses(address):
    with pytest.raises(ValueError):
        Feed.parse(address)


def test_kafka_source_options():
    assert kafka_options(
        Feed("methane", "kafka", "a:9092", only_new=True, batch_limit=9)
    ) == {
        "kafka.bootstrap.servers": "a:9092",
        "subscribe": "methane",
        "startingOffsets": "latest",
        "maxOffsetsPerTrigger": "9",
    }


def test_kafka_records_get_unique_seq_in_offset_order(spark):
    records = [(b"a", 0, 7, at(0)), (b"b", 1, 7, at(0)), (None, 0, 8, at(1))]
    schema = "value binary, partition int, offset bigint, timestamp timestamp"
    messages = values(
        from_kafka_records(spark.createDataFrame(records, schema)),
        "seq",
        "line",
        "received_at",
    )
    assert [message[1:] for message in messages] == [("a", 0), ("b", 0), (None, 1)]
    assert len({message[0] for message in messages}) == 3


def test_rejects_kafka_partition_that_would_cause_seq_collision(spark):
    records = spark.sql(
        "SELECT binary('') AS value, 4096 AS partition, 0L AS offset, now() AS timestamp"
    )
    with pytest.raises(PySparkException, match="at most 4096 partitions"):
        from_kafka_records(records).collect()


def make_numbered_messages(spark):
    ids_df = spark.range(3000).repartition(4)
    return ids_df.select(
        "id",
        (col("id") % 3).alias("station_id"),
        col("id").cast("string").alias("message"),
    )


def test_outgoing_kafka_records_are_keyed_ordered_and_have_id_header(spark):
    records = [
        row
        for row in to_kafka_records(make_numbered_messages(spark), ["id"]).collect()
        if row.key == "1"
    ]
    assert [int(record.value) for record in records] == list(range(1, 3000, 3))
    assert json.loads(records[0].headers[0].value) == {"station_id": 1, "id": 1}


def test_text_feed_publish_is_idempotent_and_preserves_order(spark, tmp_path):
    feed = Feed(str(tmp_path / "feed"), "text")
    archive_path = str(tmp_path / "archive")
    with configured(spark, "spark.sql.adaptive.coalescePartitions.enabled", False):
        for _ in range(2):
            publish(make_numbered_messages(spark), feed, "first", ["id"])
    assert len(list(tmp_path.glob("feed/*/part-*"))) > 1
    options = RunOptions(str(tmp_path / "checkpoint"), available_now=True)
    start_archiver(spark, {"numbers": feed}, archive_path, options).wait()
    received = values(read_message_archive(spark, archive_path), "seq", "line")
    assert [int(line) for _, line in received] == list(range(3000))
