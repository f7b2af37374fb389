"""Readers for input tables, dump directories and job output tables."""
