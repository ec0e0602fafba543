"""Models trained on loaded data to impute missing values or flag anomalies in later loads."""
