"""Clinic sales and revenue reports."""
