"""Generic DataFrame operators: data-quality checks, deduplication, joins, unions and series."""
