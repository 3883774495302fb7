"""marketstar: marketplace order ingestion, star-schema modelling and reporting on Spark.

The library reads a marketplace's entity exports (orders, customers, items, payments,
reviews, products, sellers, geolocation, category names), publishes them as keyed JSON
messages on topics, ingests those topics with Structured Streaming, models the data as
a star schema around an item-grain order fact, and reports on it in batch or live.

Layout:

* ``sources``   readers and writers: exports, landing folders, archives, topics, stores
* ``functions`` column expressions: strict timestamps, JSON envelopes, text checks
* ``operators`` reusable DataFrame -> DataFrame building blocks
* ``plans``     the batch jobs (reports, star schema, analytics, quality checks,
                messages, and the SQL surface in ``plans.sql``)
* ``streaming`` the streaming jobs (ingest, upserts, live counts, incremental publish)
* ``jobs``      the entry points and the ``python -m marketstar`` command line
"""

__version__ = "0.1.0"
