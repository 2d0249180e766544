"""Whole jobs: read tables, run operators, return or store results."""
