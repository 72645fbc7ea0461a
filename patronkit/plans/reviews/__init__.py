"""Text analysis and recommendation prediction for clothing reviews."""
