"""Garment sizing: predict chest circumference and shirt size from other body measurements."""
