"""Classifiers trained on the fitted features, and model-based data diagnostics."""
