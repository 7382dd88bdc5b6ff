"""Partitioning strategies: range slicing, key salting and broadcasting."""
