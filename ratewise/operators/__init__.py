"""Table operators: filters, joins, aggregates, ranking and keyed tables."""
