"""tallyspark: shared-expense ledger analytics on Spark.

Every pipeline is a composition of DataFrame transforms over many ledgers at
once; ``ledger_id`` (the owner's user id) is part of every key, group and
window.  Sub-packages:

* ``sources``   - typed readers for landed feeds and stored tables, versioned sinks
* ``functions`` - column expressions (date parsing, money, classification rules)
* ``operators`` - reusable relational building blocks (latest record per key,
                  as-of rate lookup, recurrence expansion, skew-safe numbering)
* ``plans``     - the six pipelines: sync, income, currency, reconcile,
                  forecast and report
* ``streaming`` - Structured Streaming versions of the feed merges
* ``jobs``      - ready-to-run jobs taking ``(spark, data_dir)``
"""

__version__ = "0.1.0"
