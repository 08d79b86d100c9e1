"""Reusable DataFrame transformations: ETL steps and skew-resistant primitives."""
