"""Forecasting, scoring and recommendation models. Predictions are evaluated on held-out weeks."""
