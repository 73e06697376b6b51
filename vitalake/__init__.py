"""vitalake: Spark jobs for a health-data lake.

Raw delimited feeds land in an incoming layer and move through bronze
(landed as-is), silver (cleaned, partitioned) and gold (published series).
Alongside the layer jobs the package holds the analytic reports a data team
runs over the same feeds: child-health indicators, marketing deliveries and
blood donations.

Subpackages:
    functions  -- Column expressions (label slugs, number parsing, normalisers).
    sources    -- Readers and writers for delimited text, Parquet and snapshots.
    operators  -- Reusable DataFrame operators (row numbering, neighbours,
                  latest-per-key, upserts, intervals, quantiles, sessions).
    plans      -- The jobs and reports, one module per feed.
    streaming  -- Structured Streaming jobs over the same feeds.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
