"""Column expressions: content IDs, cleansing and text helpers."""

from linkgraph.functions.cleanse import (
    ACCENTED_LETTERS,
    PLAIN_LETTERS,
    drop_header_rows,
    fill_blank,
    fold_upper,
    is_blank,
    keep_source_rows,
    not_blank,
    ntz,
    pad_key,
    person_key,
    plausible_birth,
)
from linkgraph.functions.ids import as_text, content_id, edge_id, packed_id, unpacked_id

__all__ = [
    "ACCENTED_LETTERS", "PLAIN_LETTERS", "as_text", "content_id", "drop_header_rows",
    "edge_id", "fill_blank", "fold_upper", "is_blank", "keep_source_rows", "not_blank", "ntz",
    "packed_id", "pad_key", "person_key", "plausible_birth", "unpacked_id",
]
