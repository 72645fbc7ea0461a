"""Sentiment analysis of short public messages: weak labels, training corpus, vectors and models."""
