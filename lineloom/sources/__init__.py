"""Readers for catalog tables, landed API responses, style lookups and exported documents."""
