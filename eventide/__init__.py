"""eventide: event analytics for taxi, payment and text feeds on Spark.

The same operators run on batch tables and on Structured Streaming inputs.
Sub-packages:

* ``sources``   -- declared schemas and readers for the feeds (batch and stream).
* ``functions`` -- column expressions: city box, grid cells, distances,
  headings, time buckets, tokenisation and text formats.
* ``operators`` -- DataFrame -> DataFrame building blocks (joins, running
  aggregates, alerts, sketches, graph and learning jobs).
* ``plans``     -- named end-to-end jobs taking ``(spark, data_dir)``.
* ``streaming`` -- streaming forms of the jobs: watermarks, state, sinks.
"""

__version__ = "0.1.0"
