"""orderlake: turn messy regional order drops into a trusted, partitioned order table.

The package is organised by what a data team touches:

* ``functions``  - column expressions (date parsing, currency repair, price coercion, money).
* ``operators``  - DataFrame-to-DataFrame building blocks (dedup, cleaning, checks, merges).
* ``sources``    - reading and writing the lake: raw tables, landed JSON Lines, Parquet, catalog.
* ``plans``      - complete jobs and reports, each a function of ``(spark, root)``.
* ``streaming``  - Structured Streaming versions of ingestion and defect counting.

Everything runs as Spark DataFrame plans; only strict JSON line parsing uses a vectorised
Python helper.
"""

__all__ = ["errors", "schemas"]
