"""Reusable DataFrame operators: conforming, ranking, checks, writers."""
