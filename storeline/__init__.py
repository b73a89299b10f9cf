"""storeline: retail sales and store-network analytics on Spark.

The package turns raw exports of a retail sales warehouse and its store network
(a packed wide-column sales export, a cell-per-row dump, captured controller
walks, host lists, backup attempts, switch transcripts, controller payloads and
guest whitelists) into typed tables and reports, using only DataFrame and
Spark SQL expressions so that Catalyst plans every step.

Layout:

* ``sources``   - declared table schemas, line-file parsers and storage helpers
* ``functions`` - reusable column expressions (amount and time parsing, tokens)
* ``operators`` - DataFrame -> DataFrame building blocks
* ``plans``     - the jobs: each takes ``(spark, data_dir)`` and returns a DataFrame
* ``streaming`` - the same jobs run incrementally with Structured Streaming
"""

__all__ = ["__version__"]

__version__ = "0.1.0"
