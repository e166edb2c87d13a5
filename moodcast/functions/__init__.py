"""Declared schemas and shared column expressions."""
