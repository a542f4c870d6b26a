"""Models trained on historical data. They are tested on held-out data, not against fixed output."""
