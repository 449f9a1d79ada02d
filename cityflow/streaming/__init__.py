"""Streaming jobs that keep warehouse tables up to date and resume when restarted on the same warehouse.

Readings can arrive days late and must still be processed, so a watermark cannot bound the state. Where possible,
the target table serves as the state instead: each micro-batch reads only the partitions it affects.
"""
