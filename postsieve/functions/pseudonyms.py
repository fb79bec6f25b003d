"""Names of accounts that say nothing about the account without a secret."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from postsieve.functions.text import MENTION_PATTERN

BLOCK = 64  # bytes of a SHA-256 block


def keyed_digest(message: Column, secret: str) -> Column:
    """HMAC-SHA256 of a text, in hexadecimal."""
    key = bytearray(secret.encode())
    if len(key) > BLOCK:
        raise ValueError(f"the secret has more than {BLOCK} bytes")
    inner, outer = (F.lit(bytearray(b ^ pad for b in key.ljust(BLOCK, b"\0"))) for pad in (0x36, 0x5C))
    return F.sha2(F.concat(outer, F.unhex(F.sha2(F.concat(inner, message.cast("binary")), 256))), 256)


def pseudonym(platform: Column, name: Column, secret: str) -> Column:
    """16 hexadecimal digits for an account; its name counts in any case."""
    return F.substring(keyed_digest(F.to_json(F.struct(platform.alias("p"), F.lower(name).alias("n"))), secret), 1, 16)


def with_pseudonymous_mentions(text: Column, platform: Column, secret: str) -> Column:
    """The text with the pseudonym of each mentioned account in place of its handle."""
    names = F.regexp_extract_all(text, F.lit(MENTION_PATTERN), 0)
    hidden = F.concat(F.transform(names, lambda name: F.concat(
        F.lit("@"), pseudonym(platform, F.substring(name, 2, 2**31 - 1), secret))), F.array(F.lit("")))
    return F.array_join(F.flatten(F.zip_with(F.split(text, MENTION_PATTERN, -1), hidden, lambda said, name: F.array(said, name))), "")
