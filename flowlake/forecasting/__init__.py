"""Forecasts and station models, trained with Spark ML on a time-based train/test split."""
