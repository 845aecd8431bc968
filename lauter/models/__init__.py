"""Count-based models that impute missing listing data. Each model is stored as a table."""
