"""Readers and writers for the wardrobe, rule, request and log tables."""
