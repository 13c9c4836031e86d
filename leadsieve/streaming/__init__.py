"""Structured Streaming jobs that update stored tables as invoices and billing data arrive.

No job uses a watermark, because late data must never be dropped. State is instead built from
order-independent aggregates and is bounded per key.
"""
