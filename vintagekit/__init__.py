"""Spark-native engine for statistics published as a series of versioned releases.

The package turns landed release files, listing pages and two lookup files into a
map of when each institution and degree level first appeared, how many graduates
it brought and where it is.  Every step is a ``DataFrame -> DataFrame`` function
so Catalyst sees one lazy plan from the Parquet scan to the sink.

Layout:

* ``functions``  - column expressions (lenient integer reading, release dating).
* ``operators``  - relational building blocks (first appearance, lookups, margins,
  audits, graph clusters).
* ``sources``    - readers and writers (CSV text held as lines, CSV files, HTML
  listing pages, Parquet history, CSV export).
* ``plans``      - composed jobs that read the stored tables and return results.
* ``streaming``  - Structured Streaming versions of ingest and first appearance.
"""

__all__ = ["functions", "operators", "sources", "plans", "streaming"]
