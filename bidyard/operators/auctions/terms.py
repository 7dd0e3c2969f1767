"""Auction system constants. All values are matched exactly, including case and whitespace."""

# Values of `op` in the call log.
LIST = "list"
BID = "bid"
CANCEL = "cancel"
SWEEP = "sweep"
HISTORY = "history"
WRITE_OPS = (LIST, BID, CANCEL, SWEEP)
KNOWN_OPS = (*WRITE_OPS, HISTORY)

# Auction and bid statuses, exactly as stored in the tables.
ACTIVE = "Active"
CANCELLED = "Cancelled"
FINISHED_BY_TIME = "FINISHED by TIME"
FINISHED_BY_PRICE = "FINISHED by PRICE"
INACTIVE = "Inactive"
WINNER = "Winner"
LOST = "Lost"
FINISHED_STATUSES = (FINISHED_BY_TIME, FINISHED_BY_PRICE)
AUCTION_STATUSES = (ACTIVE, CANCELLED, *FINISHED_STATUSES)
BID_STATUSES = (ACTIVE, INACTIVE, CANCELLED, WINNER, LOST)

# Error codes for rejected calls. Each operation runs its validations in error code order.
LISTING_WITHOUT_PRODUCT = 50000
UNKNOWN_PRODUCT = 50001
ALREADY_LISTED = 50002
NOT_ON_SALE = 50003
BID_WITHOUT_IDS = 50010
UNKNOWN_BIDDER = 50011
BID_WITHOUT_ACTIVE_AUCTION = 50012
AUCTION_EXPIRED = 50013
BID_ABOVE_CAP = 50014
BID_NOT_ABOVE_PRICE = 50015
BID_INCREMENT_TOO_SMALL = 50016
CANCEL_WITHOUT_PRODUCT = 50020
CANCEL_WITHOUT_ACTIVE_AUCTION = 50021
HISTORY_WITHOUT_CUSTOMER = 50030
UNKNOWN_CUSTOMER = 50031
HISTORY_WITHOUT_RANGE = 50032

# Message returned to the caller for each error code.
ERROR_MESSAGES = {
    LISTING_WITHOUT_PRODUCT: "ProductID cannot be NULL.",
    UNKNOWN_PRODUCT: "Product not found.",
    ALREADY_LISTED: "This product already has an active auction.",
    NOT_ON_SALE: "Product is not currently commercialized.",
    BID_WITHOUT_IDS: "ProductID and CustomerID are required.",
    UNKNOWN_BIDDER: "Customer not found.",
    BID_WITHOUT_ACTIVE_AUCTION: "No active auction found for this product.",
    AUCTION_EXPIRED: "This auction has expired.",
    BID_ABOVE_CAP: "Bid exceeds the maximum bid limit.",
    BID_NOT_ABOVE_PRICE: "Bid must be higher than the current bid.",
    BID_INCREMENT_TOO_SMALL: "Bid increment is below the minimum.",
    CANCEL_WITHOUT_PRODUCT: "ProductID cannot be NULL.",
    CANCEL_WITHOUT_ACTIVE_AUCTION: "No active auction found for this product.",
    HISTORY_WITHOUT_CUSTOMER: "CustomerID cannot be NULL.",
    UNKNOWN_CUSTOMER: "Customer not found.",
    HISTORY_WITHOUT_RANGE: "StartTime and EndTime are required.",
}

# Sort keys for applying calls and bids. IDs are only roughly chronological, so they are just tiebreakers.
CALL_ORDER = ("called_at", "call_id")
BID_ORDER = ("bid_date", "bid_id")

# Sentinel call IDs that sort before or after all calls with the same timestamp.
MIN_CALL_ID = -(2**63)
MAX_CALL_ID = 2**63 - 1
