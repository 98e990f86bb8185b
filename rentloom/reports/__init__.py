"""Market metrics, data profiles and duplicate reports for dashboards and charts."""
