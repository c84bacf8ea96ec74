"""Multi-step jobs: model training and tuning, the full training run, storage."""
