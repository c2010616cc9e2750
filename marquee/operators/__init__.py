"""DataFrame-to-DataFrame operators: record maps, table cleaning, joins, aggregates and profiles."""
