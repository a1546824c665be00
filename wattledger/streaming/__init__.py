"""Structured Streaming jobs that update results incrementally as files arrive.

Late data is always accepted, since a correction may arrive weeks after the original reading.
A watermark would drop it, and a state store without a watermark would grow without bound. These
jobs therefore persist their state in tables, and each micro-batch recomputes only the affected
days, months or portfolios.
"""
