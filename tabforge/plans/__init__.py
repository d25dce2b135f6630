"""Recipes and the pipeline stages that run them, from raw files to registered models."""
