"""marquee: clean, reconcile, profile and load messy multi-source tables with Spark.

The library turns schemaless JSON records and loosely typed CSV exports into
clean, analysis-ready DataFrames.  Every step is a DataFrame expression, so
Catalyst can push filters into scans, prune columns and pick join strategies.

Layout
------
sources    readers for JSON records and CSV files, and table targets (writers)
functions  column expressions: variant values, free-text money/date/duration
           parsing, strict and lenient casts
operators  table-level building blocks: key filters, synonym merging,
           keep-first deduplication, pivots, profiling, sketches, linkage
plans      the film-catalogue jobs composed from the operators
streaming  Structured Streaming versions of the loading and counting jobs
"""

__version__ = "0.1.0"
