"""Document collections: MongoDB through its Spark connector, or exported files."""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession, types as T


@dataclass(frozen=True)
class CollectionSource:
    """A collection: ``uri``/``database``/``collection`` for MongoDB, or ``path`` for an export."""

    collection: str
    uri: str | None = field(default=None, repr=False)
    database: str | None = None
    path: str | None = None
    format: str = "json"
    options: dict = field(default_factory=dict)

    def validate(self) -> CollectionSource:
        if self.path is None and not (self.uri and self.database and self.collection):
            raise ValueError("missing connection settings: uri, database and collection are required")
        return self


def mongo_options(source: CollectionSource) -> dict[str, str]:
    """Options of the MongoDB Spark connector for a whole collection."""
    return {"connection.uri": source.uri, "database": source.database, "collection": source.collection,
            **source.options}


def read_collection(spark: SparkSession, source: CollectionSource,
                    schema: T.StructType | None = None) -> DataFrame:
    """Read a whole collection.  Without ``schema`` the nested schema is inferred."""
    source.validate()
    if source.path is None:
        reader = spark.read.format("mongodb").options(**mongo_options(source))
    else:
        reader = spark.read.format(source.format).options(**source.options)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.load(source.path) if source.path is not None else reader.load()
