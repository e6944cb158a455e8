"""Domain-agnostic DataFrame operators: joins, aggregations, statistics and encodings."""
