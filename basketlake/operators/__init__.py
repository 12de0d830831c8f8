"""DataFrame operators: filters, deduplication, quality checks, joins and aggregates."""
