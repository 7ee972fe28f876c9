"""DataFrame operators; each takes and returns DataFrames and runs across all networks."""
