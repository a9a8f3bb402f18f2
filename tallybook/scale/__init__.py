"""Utilities for distributing work evenly across the cluster when keys are skewed."""
