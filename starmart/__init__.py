"""starmart: an order-analytics warehouse built on Spark DataFrames.

The package ingests raw marketplace feeds (orders, lines, payments, reviews,
customers, products, sellers, geolocation, category names), cleans them with
per-table reports, maintains a star schema with type-2 customer history on
Parquet, gates every load on data-quality checks and answers business and
dashboard questions.

Layout:

* ``functions``  Column-level helpers: stripping, parsing, rounding, keys.
* ``sources``    Reading feeds (Parquet or CSV), staging and versioned storage.
* ``operators``  DataFrame -> DataFrame operators: dedup, cleaning, merges,
                 the dimensional model, quality checks, analytics, dashboard.
* ``plans``      Whole jobs that take a data directory and return a DataFrame.
* ``streaming``  Structured Streaming versions of the fact and revenue loads.
"""

__version__ = "0.1.0"
