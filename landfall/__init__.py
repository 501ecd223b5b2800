"""landfall: land operational data in a data lake with Spark.

The package reads relational tables, document collections, CSV exports and
message topics (in batch or as streams), decodes JSON payloads into typed
columns, merges collections with different schemas, and writes dated JSON or
Parquet snapshots and checkpointed streams.  Every step is a DataFrame or
Structured Streaming plan, so the same code runs on a laptop and a cluster.

Modules:

* ``landfall.sources``   - readers for files, JDBC tables, collections, topics
* ``landfall.functions`` - column-level helpers (decode, encode, day stamps, text)
* ``landfall.operators`` - DataFrame -> DataFrame operators
* ``landfall.sinks``     - snapshot, day-partition, JSON-array and topic writers
* ``landfall.streaming`` - streaming sinks and stateful stream jobs
* ``landfall.plans``     - end-to-end jobs and analytic queries over the landed data
"""

__version__ = "0.1.0"
