"""Structured Streaming jobs. None uses a watermark, because arbitrarily late posts still count."""
