"""Column-level helpers used across the operators."""

from riskloom.functions.columns import (
    display_label, document_status, guarded_ratio, is_default, nan_to_null,
    normalise_category, normalise_state, safe_rate,
)
from riskloom.functions.hashing import keyed_hash
