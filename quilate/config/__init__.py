"""Configuration maintained by data owners: KPI thresholds and the Gold table's data contract."""
