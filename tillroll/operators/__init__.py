"""Reusable DataFrame transformations: cleaning, pricing, aggregation and skew-safe primitives."""
