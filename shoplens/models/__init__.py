"""Learned scores and forecasts, trained with Spark MLlib on features built by Spark."""
