"""Forecasting models, with utilities for evaluation and explainability."""
