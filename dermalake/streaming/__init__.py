"""Structured Streaming versions of the jobs: tables kept current while inputs arrive."""
