"""carledger: a Spark-native tracker for classified used-car adverts.

Adverts arrive as JSON header messages and stored detail pages. The library
lands them in keyed, day-partitioned tables, builds a cleaned daily snapshot
with as-of joins, summarises each advert's price movement, time to sale and
equipment, and exports the results as JSON or delimited text. Every job is a
DataFrame plan, so the work is partitioned and shuffled by Spark.

Layout:

* ``functions``  column expressions: cleaning, payload decoding, features,
  calendar helpers, and the small HTML reader used inside ``mapInPandas``.
* ``operators``  generic table operators: latest row per key, as-of joins.
* ``sources``    landing-table scans, the keyed table store with its upsert
  and progress markers, and the JSON / delimited exports.
* ``plans``      the jobs themselves, one module per subject.
* ``streaming``  Structured Streaming ingest and running counts.
* ``jobs``       one function per named job, taking ``(spark, source_dir)``.
"""

__all__ = ["__version__"]

__version__ = "0.1.0"
