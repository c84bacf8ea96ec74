"""Readers and cleaners for the purchase feed, the text export and stored scores."""
