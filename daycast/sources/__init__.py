"""Readers for input tables and CSV batches, and writers for job results."""
