"""Jobs that combine operators with their reads and writes. Every job is safe to rerun."""
