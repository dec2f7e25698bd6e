"""Shared storage, intermediate results and tables with atomic commits."""
