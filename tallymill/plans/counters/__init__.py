"""Performance counters: from raw server logs to a star schema, derived metrics and fleet monitoring."""
