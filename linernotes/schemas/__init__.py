"""Schemas, keys and relationships for the flat and nested catalogs."""
