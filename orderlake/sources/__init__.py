"""Reading and writing the lake: source tables, landed JSON Lines, curated Parquet and the
catalog."""
