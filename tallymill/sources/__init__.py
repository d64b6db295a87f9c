"""Data sources and sinks: input tables, event shards, text logs, stored tables and scratch space."""
