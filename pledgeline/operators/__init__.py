"""Reusable DataFrame transformations, each designed to handle key skew."""
