"""Forecasting, baseline and classification models trained on the feeds."""
