"""Column expressions: numeric helpers, metric aggregates and CSV field parsers."""
