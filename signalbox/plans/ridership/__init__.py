"""Ridership jobs: live counts, reports, expected demand and demand models."""
