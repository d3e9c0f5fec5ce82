"""Spark models for forecasting, station clustering, weather effects and unmet demand."""
