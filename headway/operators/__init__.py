"""Relational operators: parsing, delays, rollups, reports, catalogue, tracking."""
