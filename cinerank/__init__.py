"""cinerank: rating analytics and recommendations on Spark.

The package turns raw movie, rating and tag logs into typed tables, computes
the rating statistics and genre rankings a catalogue service shows, trains and
evaluates matrix-factorisation recommenders, and answers logged lookups in
bulk.  Every operator is a function from DataFrames to DataFrames, so Catalyst
plans the whole job; Python runs inside tasks only where a small dense solve or
a blocked matrix product is needed.

Layout:

* ``functions``  column expressions (trimming, date parsing, argument rules, JSON)
* ``sources``    raw-table readers, CSV files and the versioned table store
* ``operators``  the relational and model-building operators
* ``plans``      jobs that read raw tables from a folder and run one task each
* ``streaming``  Structured Streaming versions of the loading and statistics jobs
"""

__version__ = "0.1.0"
