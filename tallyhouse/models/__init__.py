"""Forecasting and classification models, each evaluated on held-out data."""
