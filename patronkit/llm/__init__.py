"""Text corpus preprocessing for language model training.

Nothing else in the library imports this package, so it can be left out of an installation.
"""
