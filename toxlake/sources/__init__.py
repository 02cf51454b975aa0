"""Readers and writers: declared table schemas, CSV, manifests, layered storage."""
