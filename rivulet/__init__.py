"""rivulet: stream-and-table analytics written on Spark DataFrames.

The package holds plain ``DataFrame -> DataFrame`` functions:

* ``sources``   readers and decoders for feeds, lines, CSV, JSON, JDBC and encrypted files
* ``functions`` column expressions: record parsing, scalar helpers, user aggregates
* ``operators`` windows, running (prefix) aggregates, count windows, joins, rankings,
  lateness classification and changelog application
* ``sinks``     writers for text, sharded, encrypted, topic-shaped and upsert outputs
* ``streaming`` Structured Streaming forms of the stateful operators
* ``plans``     the named analytics jobs, each a function of ``(spark, folder)``
"""

__version__ = "0.1.0"
