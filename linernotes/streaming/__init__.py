"""Structured Streaming jobs that update tables incrementally as files arrive.

Each job owns a directory holding its output and checkpoint, and resumes from that checkpoint on
restart. No job uses a watermark, because rows can arrive years late and must not be dropped.
"""
