"""Data sources and storage: input tables, topics, stored tables and scratch space."""
