"""MLlib models: cancellation risk and arrival delay."""
