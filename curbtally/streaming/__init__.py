"""Streaming jobs. Each stores its output and checkpoint in one directory and resumes with exactly-once semantics.

No job uses a watermark, because tickets can arrive years after they were issued and must still be counted.
"""
