"""Streaming jobs that update tables incrementally as files land, replacing scheduled full reruns.

Data can arrive weeks late and must never be dropped, so a watermark could never evict state.
The streams therefore persist their state in tables and merge each micro-batch into them.
"""
