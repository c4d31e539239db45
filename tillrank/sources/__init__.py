"""Readers for input tables and files, and writers for a run's tables, files and reports."""
