"""Fault signature matching using cosine similarity between reading vectors."""
