"""Recurring-revenue, web-analytics and performance-counter jobs for Apache Spark."""

__version__ = "0.1.0"
