"""Models trained on reviews and feeds, and inference utilities for pretrained models."""
