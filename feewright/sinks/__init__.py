"""Sinks that write rows of binary content to files and archives on the executors."""
