"""Prediction and forecasting models trained on the cleaned tables."""
