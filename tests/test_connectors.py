"""Connector options for Kafka, JDBC, MongoDB and S3A (no live service is started)."""

from __future__ import annotations

import json

import pytest

from landfall.__main__ import collection_sources
from landfall.session import s3a_options
from landfall.sources.collections import CollectionSource, mongo_options
from landfall.sources.jdbc import RangeSplit, TableSource, jdbc_bounds_query, jdbc_split_options
from landfall.sources.topic import TopicSource, kafka_batch_options, kafka_stream_options


def test_kafka_batch_reads_everything_by_default():
    src = TopicSource("iot_data", servers="kafka:9092")
    opts = kafka_batch_options(src, min_partitions=64)
    assert opts["startingOffsets"] == "earliest" and opts["endingOffsets"] == "latest"
    assert opts["subscribe"] == "iot_data" and opts["minPartitions"] == "64"


def test_kafka_batch_offset_ranges():
    ranges = {0: (100, 200), 3: ("earliest", "latest")}
    opts = kafka_batch_options(TopicSource("iot_data", servers="kafka:9092", partitions=(0, 1, 3)), ranges)
    assert json.loads(opts["startingOffsets"]) == {"iot_data": {"0": 100, "1": -2, "3": -2}}
    assert json.loads(opts["endingOffsets"]) == {"iot_data": {"0": 200, "1": -1, "3": -1}}
    with pytest.raises(ValueError):
        kafka_batch_options(TopicSource("iot_data", servers="kafka:9092"), ranges)


def test_kafka_stream_starts_latest_and_tolerates_loss():
    opts = kafka_stream_options(TopicSource("iot_data", servers="k:9092"), max_per_trigger=1000)
    assert opts["startingOffsets"] == "latest" and opts["failOnDataLoss"] == "false"
    assert opts["maxOffsetsPerTrigger"] == "1000"


def test_kafka_needs_servers():
    with pytest.raises(ValueError):
        TopicSource("iot_data").validate()


def test_jdbc_split_options():
    # Made-up connection settings for the test.
    src = TableSource("brokers", url="jdbc:mysql://db:3306/app", user="etl", password="not-a-secret")
    opts = jdbc_split_options(src, RangeSplit("id", 16), 1, 40000)
    assert opts["partitionColumn"] == "id" and opts["numPartitions"] == "16"
    assert opts["lowerBound"] == "1" and opts["upperBound"] == "40000" and opts["dbtable"] == "brokers"
    assert opts["preferTimestampNTZ"] == "true" and int(opts["fetchsize"]) > 0
    assert jdbc_bounds_query(src, "id").startswith("(SELECT MIN(id)")
    assert "not-a-secret" not in repr(src)


def test_mongo_options_and_validation():
    src = CollectionSource("products", uri="mongodb://mongo:27017", database="energy")
    assert mongo_options(src) == {"connection.uri": "mongodb://mongo:27017", "database": "energy",
                                  "collection": "products"}
    with pytest.raises(ValueError):
        CollectionSource("products", uri="mongodb://mongo:27017").validate()
    assert "mongo:27017" not in repr(src)


def test_s3a_options_keep_tls_on():
    # Made-up keys for the test.
    opts = s3a_options("https://store:9000", "made-up-access", "made-up-secret")
    assert opts["spark.hadoop.fs.s3a.connection.ssl.enabled"] == "true"
    assert opts["spark.hadoop.fs.s3a.multipart.size"] == "104857600"
    assert opts["spark.hadoop.fs.s3a.impl"] == "org.apache.hadoop.fs.s3a.S3AFileSystem"


def test_s3a_options_take_further_settings():
    # Made-up keys for the test.
    opts = s3a_options("https://store:9000", "made-up-access", "made-up-secret", connection_timeout=200000,
                       attempts_maximum=5, aws_credentials_provider="made.up.Provider")
    assert opts["spark.hadoop.fs.s3a.connection.timeout"] == "200000"
    assert opts["spark.hadoop.fs.s3a.attempts.maximum"] == "5"
    assert opts["spark.hadoop.fs.s3a.aws.credentials.provider"] == "made.up.Provider"


def test_collections_of_the_command_line_come_from_files_or_mongodb():
    # Made-up server address; nothing is contacted.
    found = collection_sources(["products=/exports/p.json", "installations"], "shop", "mongodb://made-up:27017")
    assert found["products"].path == "/exports/p.json" and found["products"].uri is None
    assert mongo_options(found["installations"]) == {
        "connection.uri": "mongodb://made-up:27017", "database": "shop", "collection": "installations"}
    with pytest.raises(ValueError):
        collection_sources(["installations"], None, None)


def test_json_array_paths_map_to_arrow_file_systems(tmp_path):
    from pyarrow import fs

    from landfall.sinks.json_array import _arrow_fs
    local, path = _arrow_fs(f"file:{tmp_path}/x.json", {})
    assert isinstance(local, fs.LocalFileSystem) and path == f"{tmp_path}/x.json"
    local, path = _arrow_fs(f"{tmp_path}/y.json", {})
    assert path == f"{tmp_path}/y.json"
    # Made-up endpoint and keys for the test; nothing is contacted.
    s3, path = _arrow_fs("s3a://lake/iot_data/20260301.json",
                         {"endpoint": "http://store:9000", "access": "made-up", "secret": "made-up", "ssl": "false"})
    assert isinstance(s3, fs.S3FileSystem) and path == "lake/iot_data/20260301.json"
