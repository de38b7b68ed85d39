"""DataFrame operators: records, counts, orders, positions, top-k and lookups."""
