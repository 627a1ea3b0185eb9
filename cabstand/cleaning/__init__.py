"""Validate, deduplicate and enrich raw records to produce clean trips."""
