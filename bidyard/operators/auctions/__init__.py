"""Auction listing, bidding, cancellation, settlement and reporting."""
