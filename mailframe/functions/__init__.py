"""Column-level building blocks (built-in Spark expressions only)."""

from mailframe.functions.addresses import (
    ADDRESS_PIECE,
    address_domain,
    address_mailbox,
    address_name,
    first_address,
    folded_address,
    split_addresses,
    tag_recipients,
)
from mailframe.functions.scores import recipient_score, recipient_type_label
from mailframe.functions.text import (
    blank_to_null,
    body_terms,
    file_extension,
    power_of_two_bucket,
    tokenize_body,
    trim_control,
    trim_whitespace,
    word_count,
)

__all__ = [
    "ADDRESS_PIECE",
    "address_domain",
    "address_mailbox",
    "address_name",
    "blank_to_null",
    "body_terms",
    "file_extension",
    "first_address",
    "folded_address",
    "power_of_two_bucket",
    "recipient_score",
    "recipient_type_label",
    "split_addresses",
    "tag_recipients",
    "tokenize_body",
    "trim_control",
    "trim_whitespace",
    "word_count",
]
