"""Outputs: topic envelopes and versioned tables that replace or merge per batch."""
