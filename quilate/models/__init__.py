"""Models for withdrawal risk, line type classification and per-source data quality baselines."""
