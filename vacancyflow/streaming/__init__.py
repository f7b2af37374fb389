"""Structured Streaming jobs. None uses a watermark, because dumps may arrive arbitrarily late."""
