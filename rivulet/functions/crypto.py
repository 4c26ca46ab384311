"""Authenticated encryption of text lines (AES-GCM) as Base64 column expressions.

The key is the caller's (16, 24 or 32 bytes). Encryption draws a fresh random IV
per value, so equal lines give different ciphertext; decryption authenticates, so
a changed byte or a wrong key yields null rather than garbage.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _key(key: Column | str | bytes) -> Column:
    if isinstance(key, Column):
        return key
    raw = key.encode("utf-8") if isinstance(key, str) else key
    if len(raw) not in (16, 24, 32):
        raise ValueError("AES keys are 16, 24 or 32 bytes")
    return F.lit(bytearray(raw))


def encrypt_line(value: Column, key: Column | str | bytes) -> Column:
    """``value`` encrypted with AES-GCM and encoded as one line of standard Base64."""
    cipher = F.aes_encrypt(value.cast("binary"), _key(key), F.lit("GCM"))
    return F.regexp_replace(F.base64(cipher), r"[\r\n]", "")


def decrypt_line(line: Column, key: Column | str | bytes) -> Column:
    """The plaintext of a line made by ``encrypt_line``, or null when it does not
    decode or authenticate."""
    raw = F.try_to_binary(line, F.lit("base64"))
    plain = F.try_aes_decrypt(raw, _key(key), F.lit("GCM"))
    return plain.cast("string")
