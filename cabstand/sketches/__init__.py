"""Approximate queries using bounded-size sketches, and sampling for exploratory analysis."""
