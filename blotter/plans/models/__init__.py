"""Machine learning models and forecasts."""
