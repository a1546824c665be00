"""Models trained on meter readings. Their estimates are advisory and are never used for billing."""
