"""Readers for tables, uploaded workbooks, and the statements and archives written by a run."""
