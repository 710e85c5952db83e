"""DataFrame-in, DataFrame-out operators: history, profiling, quality checks and keys."""
