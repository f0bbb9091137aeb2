"""Models trained on historical data. A trained model is a plain DataFrame that can be saved."""
