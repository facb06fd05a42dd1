"""tagpulse: trending-hashtag analytics on Spark.

Posts arrive as JSON message bodies on a topic or as a CSV export.  The library
decodes them, extracts hashtags, and computes rankings, distribution statistics,
sliding-window growth, hour-of-day profiles and co-occurring pairs with plain
DataFrame operators that work the same in batch and under Structured Streaming.

Layout:

* ``functions``  column expressions (tag grammars, time parsing, UTC helpers)
* ``sources``    readers and writers: messages, CSV export, stores, result tables
* ``operators``  DataFrame -> DataFrame building blocks
* ``plans``      ready-made jobs over a folder of tables, ``f(spark, data_dir)``
* ``streaming``  Structured Streaming jobs that keep result tables current
"""

__version__ = "0.1.0"
