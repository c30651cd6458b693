"""Datasets extracted directly from the warehouse."""
