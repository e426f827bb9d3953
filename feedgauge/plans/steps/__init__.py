"""Intermediate job results exposed as standalone queries, for tracing a metric's lineage step by step."""
