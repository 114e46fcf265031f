"""Deduplication keys and ordering that select the latest version of each entity.

Rows are ordered by source transaction date, then load timestamp, so a late-arriving old version
never replaces a newer one. The remaining columns break ties to keep the result deterministic.
"""

from coverlake.operators.latest import Grain

_RECENCY = ("src_transaction_date", "received_at")
_PROFILE_DETAILS = (
    "age",
    "door_no",
    "street",
    "city",
    "state",
    "country",
    "credit_score",
    "risk_profile",
    "claims_history",
)
_CLAIM_DETAILS = ("claim_amount", "date", "status", "investigation_required")

CUSTOMER = Grain(
    ("customer_id",),
    (*_RECENCY, "name", "dob", "dl_number", "aadhaar_number", *_PROFILE_DETAILS),
)
IDENTITY = Grain(("customer_id",), ("received_at", "aadhaar_number", "dl_number"))
POLICY = Grain(
    ("policy_id",),
    (*_RECENCY, "customer_id", "policy_type", "premium", "coverage_amount", "status"),
)
DECISION = Grain(
    ("customer_id", "policy_id"), (*_RECENCY, "risk_score", "approval_status")
)
CLAIM = Grain(("claim_id",), (*_RECENCY, "policy_id", *_CLAIM_DETAILS), by_hash=True)

# A term is one coverage period. A holding is a customer-policy pair, represented by its latest term.
TERM = Grain(
    ("customer_id", "policy_id", "start_date"),
    (*_RECENCY, "end_date", "status"),
    by_hash=True,
)
HOLDING = Grain(("customer_id", "policy_id"), ("start_date", *TERM.order), by_hash=True)

DATASET_PROFILE = Grain(("customer_id",), (*_RECENCY, "name", "dob", *_PROFILE_DETAILS))

# For silver rows, where received_at is the silver run timestamp rather than the staging timestamp.
CLAIM_ON_POLICY = Grain(
    ("policy_id", "claim_id"), (*_RECENCY, *_CLAIM_DETAILS), by_hash=True
)
