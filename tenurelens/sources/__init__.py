"""Readers for the raw HR exports and writers for datasets and marts."""
