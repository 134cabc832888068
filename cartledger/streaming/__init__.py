"""Structured Streaming jobs. They accept arbitrarily late data, so none sets a watermark."""
