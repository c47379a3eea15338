"""Structured Streaming jobs that incrementally update stored tables.

Events can arrive days late or have far-future timestamps, so no job uses a watermark and late data
is never dropped. Results do not depend on micro-batch boundaries or arrival order.
"""
