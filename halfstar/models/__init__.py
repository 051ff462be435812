"""Fitting, tuning, scoring and diagnostics for rating models."""
