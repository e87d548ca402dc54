"""lograft: log ingestion, parsing and enrichment as Spark DataFrame jobs.

The library turns raw topic records (key, value, topic, partition, offset,
timestamp) and rotated log files into typed, enriched tables, in batch or with
Structured Streaming.  Every operator is a ``DataFrame -> DataFrame``
transformation built from Spark's own expressions, so Catalyst can prune,
push down and pipeline the work.

Layout:

* ``functions``  - column-expression builders (text decoding, grok patterns,
  UTC time parts, syslog codes).
* ``operators``  - DataFrame transformations (parsers, record handling,
  device table, audits, sessions, top-k, graph components).
* ``sources`` / ``sinks`` - reading and writing records (topic transports,
  Parquet tables, log directories).
* ``plans``      - complete jobs over a folder of tables, one function per job.
* ``streaming``  - the same jobs as restartable Structured Streaming queries.
"""

__version__ = "0.1.0"
