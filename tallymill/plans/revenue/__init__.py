"""Recurring revenue pipelines: payment ingestion, monthly movements, retention metrics and payer models."""
