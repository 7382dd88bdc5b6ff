"""Idempotent sinks: replaying a micro-batch does not change the result."""
