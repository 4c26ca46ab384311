"""Structured Streaming forms of the jobs and the stateful processors they use."""
