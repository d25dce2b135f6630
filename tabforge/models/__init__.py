"""Regression models: fitting, saving, loading and predicting."""
