"""Predict loyalty membership from shopper purchases and attributes."""
