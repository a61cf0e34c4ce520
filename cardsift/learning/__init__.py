"""Classifier training, cross-validation and inspection."""
