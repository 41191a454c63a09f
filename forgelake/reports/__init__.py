"""Analytical reports: momentum, technology trends, community health and activity patterns."""
