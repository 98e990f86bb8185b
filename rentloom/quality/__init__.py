"""Data quality: blocking gates, non-blocking warnings and expectations, and scorecards."""
