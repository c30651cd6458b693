"""Tests for clinicmart."""
