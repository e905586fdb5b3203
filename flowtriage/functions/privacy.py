"""Source-address pseudonyms for the audit log."""

from __future__ import annotations

from pyspark.sql import Column, functions as F


def pseudonymize_ip(ip: Column, salt: str | None = None, length: int = 16) -> Column:
    """First ``length`` hex characters of SHA-256 over the address text.

    Unsalted by default so the pseudonym matches existing audit records.  An
    unsalted IPv4 pseudonym can be reversed by enumerating the 2^32
    addresses; pass ``salt`` (kept secret) where that matters.
    """
    text = ip if salt is None else F.concat(F.lit(salt), ip)
    return F.substring(F.sha2(text, 256), 1, length)
