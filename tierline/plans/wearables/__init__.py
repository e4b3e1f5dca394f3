"""Wearable health pipeline: builds workout and gym summaries from device registrations and four broker topics."""
