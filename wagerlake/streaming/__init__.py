"""Structured Streaming jobs: payout windows and alerts, registry capture, exposure export."""
