"""Batch jobs that change stored tables: loads, builds, merges and the nightly run."""
