"""Command-line interface for queries, jobs, streams and stored results."""
