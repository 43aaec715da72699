"""Reusable DataFrame transformations: business rules and skew-resistant joins and windows."""
