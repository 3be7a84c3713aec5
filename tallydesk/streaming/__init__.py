"""Structured Streaming jobs over change logs.

Corrections can arrive months late and out of order, so jobs use no watermarks and never drop late
data. A job can stop at any point and resume from its checkpoint without data loss or duplicates.
"""
