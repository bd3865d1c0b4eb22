"""Forecasting and clustering models trained with Spark MLlib."""
