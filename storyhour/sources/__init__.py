"""Explicit schemas, input readers and table writers."""
