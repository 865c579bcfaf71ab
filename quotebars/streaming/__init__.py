"""Structured Streaming versions of the jobs.

* :mod:`quotebars.streaming.ticks` - minute statistics with a watermark, tick
  dedupe, the late-tick side output and backup-feed parsing;
* :mod:`quotebars.streaming.deviation` - broker quotes against the public feed, as two streams;
* :mod:`quotebars.streaming.bars`  - latest bars, insert-only store loading
  and the continuously maintained spread bars.
"""
