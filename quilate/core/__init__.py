"""Shared Spark utilities: scratch storage, salted joins and connected components."""
