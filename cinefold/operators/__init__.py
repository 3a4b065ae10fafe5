"""Reusable, domain-agnostic DataFrame transformations, parameterized by column names and rules."""
