"""DataFrame-to-DataFrame operators: dedup and cleaning, quality checks, merges,
histories and sketches."""
