"""Readers, writers and shared storage locations."""
