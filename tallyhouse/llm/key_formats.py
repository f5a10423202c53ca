"""Validate the structure of decoded bytes to detect private keys and signed JWTs.

Public keys and certificates are not secrets, so they do not match.
"""

import base64
import json
import re
from typing import NamedTuple

_OPENSSH_MAGIC = b"openssh-key-v1\0"

# DER tags: INTEGER, BIT STRING, OCTET STRING, OBJECT IDENTIFIER, SEQUENCE, and optional fields.
_TAG_LETTERS = {
    0x02: "i",
    0x03: "b",
    0x04: "o",
    0x06: "d",
    0x30: "s",
    0xA0: "x",
    0xA1: "x",
    0x81: "x",
}
_CONSTRUCTED = 0x20
_MAX_NESTING = 16

# OID prefixes of the PKCS #5 and PKCS #12 password-based encryption schemes.
_PASSWORD_SCHEMES = (
    bytes.fromhex("2a864886f70d0105"),
    bytes.fromhex("2a864886f70d010c01"),
)

# Valid signature lengths, in bytes, for each JWT algorithm.
_SIGNATURE_BYTES = {
    "HS256": [32],
    "HS384": [48],
    "HS512": [64],
    "ES256": [64],
    "ES256K": [64],
    "ES384": [96],
    "ES512": [132],
    "EdDSA": [64, 114],
    **dict.fromkeys(
        ("RS256", "RS384", "RS512", "PS256", "PS384", "PS512"), range(128, 1025)
    ),
}
MAX_SIGNATURE_DIGITS = -(-4 * max(map(max, _SIGNATURE_BYTES.values())) // 3)

# A key starts with a DER SEQUENCE whose first field is a version or algorithm, or the OpenSSH magic.
KEY_PREFIX_PATTERN = re.compile(
    rb"(?s)\x30.{1,3}(?:\x02\x01[\x00\x01]|\x30.{1,2}\x06)|" + _OPENSSH_MAGIC
)

# Large enough for the largest keys in use (16,384-bit RSA).
MAX_KEY_BYTES = 2**14


class Key(NamedTuple):
    kind: str
    n_bytes: int


class _Value(NamedTuple):
    tag: int
    content: bytes
    parts: list["_Value"]

    @property
    def shape(self) -> str:
        return "".join(_TAG_LETTERS.get(part.tag, "?") for part in self.parts)


class _FieldReader:
    """Reads fields sequentially, raising ValueError if a length overruns its container."""

    def __init__(self, data: bytes):
        self.data = data
        self.at = 0

    def take(self, n_bytes: int) -> bytes:
        if self.at + n_bytes > len(self.data):
            raise ValueError("a field is longer than its container")
        self.at += n_bytes
        return self.data[self.at - n_bytes : self.at]

    def number(self, n_bytes: int) -> int:
        return int.from_bytes(self.take(n_bytes), "big")

    def ssh_string(self) -> bytes:
        return self.take(self.number(4))

    def der_value(self, depth: int = 0) -> _Value:
        tag, length = self.take(2)
        if length == 0x80 or depth > _MAX_NESTING:
            raise ValueError("not DER")
        content = _FieldReader(
            self.take(length if length < 0x80 else self.number(length - 0x80))
        )
        parts = []
        while tag & _CONSTRUCTED and content.at < len(content.data):
            parts.append(content.der_value(depth + 1))
        return _Value(tag, content.data, parts)


def private_key(data: bytes) -> Key | None:
    """Parse the private key at the start of ``data``, or return None if absent or malformed."""
    reader = _FieldReader(data)
    try:
        kind = (
            _detect_openssh_key_kind(reader)
            if data.startswith(_OPENSSH_MAGIC)
            else _detect_der_key_kind(reader)
        )
    except ValueError:
        return None
    return Key(kind, reader.at) if kind else None


def is_signed_token(header: str, payload: str, signature: str) -> bool:
    """Return whether the signature length is valid for the algorithm in the base64url header."""
    try:
        header_fields = json.loads(decode_base64(header))
        decode_base64(payload)
        return len(decode_base64(signature)) in _SIGNATURE_BYTES[header_fields["alg"]]
    except (ValueError, KeyError, TypeError, RecursionError):
        return False


def decode_base64(encoded: str) -> bytes:
    """Decode standard or URL-safe base64, with or without padding."""
    return base64.urlsafe_b64decode(encoded + "==")


def _detect_der_key_kind(reader: _FieldReader) -> str | None:
    key = reader.der_value()
    if _TAG_LETTERS.get(key.tag) != "s" or len(key.parts) < 2:
        return None
    first, second, *rest = key.parts
    if key.shape == "so":
        is_encrypted = first.shape[:1] == "d" and first.parts[0].content.startswith(
            _PASSWORD_SCHEMES
        )
        return "encrypted_key" if is_encrypted else None
    if first.content not in (b"\0", b"\1"):
        return None
    if re.fullmatch("isox*", key.shape) and second.shape[:1] == "d":
        inner_reader = _FieldReader(rest[0].content)
        inner_reader.der_value()
        return "pkcs8_key" if inner_reader.at == len(inner_reader.data) else None
    if re.fullmatch("iox*", key.shape):
        return (
            "ec_key"
            if first.content == b"\1" and 20 <= len(second.content) <= 72
            else None
        )
    key_params = [int.from_bytes(part.content, "big") for part in key.parts[1:6]]
    if re.fullmatch("i{9}s?", key.shape):
        modulus, _, _, p, q = key_params
        return "rsa_key" if p * q > 1 and modulus % (p * q) == 0 else None
    if key.shape == "iiiiii":
        p, q, *_ = key_params
        return "dsa_key" if q > 1 and p % q == 1 else None
    return None


def _detect_openssh_key_kind(reader: _FieldReader) -> str | None:
    reader.take(len(_OPENSSH_MAGIC))
    cipher, _kdf_name, _kdf_options = (reader.ssh_string() for _ in range(3))
    key_types = [
        _FieldReader(reader.ssh_string()).ssh_string() for _ in range(reader.number(4))
    ]
    private_section = _FieldReader(reader.ssh_string())
    if not key_types:
        return None
    if cipher == b"none":
        checkint1 = private_section.take(4)
        checkint2 = private_section.take(4)
        if checkint1 != checkint2 or private_section.ssh_string() != key_types[0]:
            return None
    return "openssh_key"
