"""Readers for the four kinds of input: tables, collections, topics and CSV files."""

from landfall.sources.collections import CollectionSource, read_collection
from landfall.sources.files import read_csv
from landfall.sources.jdbc import RangeSplit, TableSource, range_predicates, read_jdbc, read_table
from landfall.sources.topic import (TopicSource, offset_window, read_topic,
                                    read_topic_stream)

__all__ = [
    "CollectionSource", "RangeSplit", "TableSource", "TopicSource", "offset_window",
    "range_predicates", "read_collection", "read_csv", "read_jdbc", "read_table", "read_topic",
    "read_topic_stream",
]
