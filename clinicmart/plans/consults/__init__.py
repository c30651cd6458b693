"""Consults, their follow-ups and conversion to dental sales."""
