"""Relational and keyed operators built from DataFrame calls."""
