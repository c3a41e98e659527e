"""Batch jobs. Each reads and writes a deployment's tables and can be restarted after an interruption."""
