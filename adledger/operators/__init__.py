"""DataFrame-to-DataFrame steps: contract, validation, dedup, merge, metrics, reports."""
