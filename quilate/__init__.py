"""Spark customer data and quality pipelines: debt streaks, trusted phones, KPIs, page inlining."""

__version__ = "0.1.0"
