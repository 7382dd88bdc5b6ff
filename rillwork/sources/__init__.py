"""Readers for declared tables, partitioned logs, files and databases."""
