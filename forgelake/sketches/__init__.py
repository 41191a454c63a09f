"""Approximate aggregations using fixed-size sketches that merge across tasks and days, avoiding exact-count shuffles."""
