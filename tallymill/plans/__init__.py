"""Batch jobs and reports, one package per domain: ``revenue``, ``web`` and ``counters``."""
