"""Structured Streaming jobs for incoming patient files and a live result feed.

Clinical records can arrive a year late, so these streams have no watermark and never drop late
data. Each stream stores its checkpoint alongside its output and resumes from it.
"""
