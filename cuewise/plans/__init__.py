"""Whole jobs and one function per named query."""
