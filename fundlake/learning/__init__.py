"""Machine learning jobs for forecasting, clustering and scoring warehouse data."""
