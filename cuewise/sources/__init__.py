"""Readers and writers: corpus tables, raw delivered records, the CSV training set."""
