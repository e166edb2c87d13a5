"""Readers for landed tables, raw JSON lake layers and API payloads."""
