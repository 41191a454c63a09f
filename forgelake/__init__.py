"""Forgelake: a Spark warehouse and analytics library for the public activity of a code-hosting site."""

__version__ = "0.1.0"
