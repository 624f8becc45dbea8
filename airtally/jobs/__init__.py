"""Rerunnable batch jobs that maintain tables in a caller-supplied folder."""
