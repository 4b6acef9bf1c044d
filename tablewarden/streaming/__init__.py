"""Structured Streaming implementations of the recurring jobs.

Each job returns its running query, which by default stops after processing all available data. Set ``every`` to a
trigger interval, such as ``"1 minute"``, to keep it running. No job uses a watermark, so late data is never dropped.
"""
