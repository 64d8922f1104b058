"""Domain-agnostic DataFrame operators: quantiles, ranking, joins and metrics."""
