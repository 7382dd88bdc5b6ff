"""Structured Streaming support for the operators, with state that persists across restarts."""
