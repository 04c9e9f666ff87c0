"""Readers, input checks and stage writers."""
