"""Table operators: keyed aggregates, lookup joins, set comparisons, schema
conforming, deduplication, percentiles, sketches, graph rank and models."""
