"""hitlens: access-log analytics on Spark DataFrames.

Subpackages:

* ``sources``   - readers of log lines, feature-vector text and geo answers, plus sinks
* ``functions`` - column expressions (line grammar, timestamps, clock keys, number text)
* ``operators`` - table operators (parsing, reports, geo, similarity, sketches, vectors)
* ``plans``     - multi-step jobs (request k-means, incremental ingest, console session)
* ``streaming`` - Structured Streaming versions of ingestion, running counts and the geo cache
"""

__all__ = ["session"]
