"""Forecasting and machine learning models, all fitted by Spark jobs over the full input."""
