"""Generic DataFrame operators: filters, joins, aggregates, dedupe, top-k, set operations, checks, scoring."""
