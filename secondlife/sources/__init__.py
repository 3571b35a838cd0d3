"""Readers and writers for the resale tables."""
