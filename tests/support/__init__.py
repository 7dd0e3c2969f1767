"""Test data, a sequential reference model of the auctions, and result comparison helpers."""
