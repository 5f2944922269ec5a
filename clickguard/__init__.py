"""clickguard: invalid-traffic analytics for advertising click logs on Spark.

Operators are plain functions from DataFrames to DataFrames, grouped by stage:

* ``functions``  - column expressions (IP, e-mail, device, referrer, hashing)
* ``sources``    - table schemas, readers, the versioned table store and upserts
* ``operators``  - cleaning, rules, signals, features, reports, graph, models
* ``plans``      - named jobs that read a folder of tables and run one stage
* ``streaming``  - Structured Streaming forms of ingest, dedup, bursts, signals
"""

from clickguard.session import DEFAULT_AS_OF, build_session, prepare_session

__all__ = ["DEFAULT_AS_OF", "build_session", "prepare_session"]
