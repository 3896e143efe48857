"""Generic DataFrame operators: grouped sums and top-k, reporting-quality checks, skew-safe running
sums, country conformance, latest-report merges, profiles and sketches."""
