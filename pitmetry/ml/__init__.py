"""MLlib models for fault detection, classification and prediction."""
