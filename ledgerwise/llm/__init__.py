"""Operators that prepare text for training language models: scoring, de-duplication,
language identification, archives, decontamination, mixing and chat rendering."""
