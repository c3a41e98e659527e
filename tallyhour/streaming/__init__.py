"""Structured Streaming versions of the jobs, for processing input as it arrives."""
