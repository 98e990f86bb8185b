"""Feature engineering, baseline price models and model validation."""
