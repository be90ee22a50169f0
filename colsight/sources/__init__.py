"""Readers for raw datasets, column files, manifests, dictionaries and portal tables."""
