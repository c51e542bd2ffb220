"""Structured Streaming jobs that process incoming Parquet files.

Each job stores its checkpoint and tables under one root directory and resumes from there. No job
uses a watermark, so late data is never dropped and results are independent of batch boundaries.
"""
