"""Readers and writers: landed API responses and the layer tables."""
