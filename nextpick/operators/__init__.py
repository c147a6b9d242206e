"""Reusable DataFrame transformations that produce exact results under heavy key skew."""
