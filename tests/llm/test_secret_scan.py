"""All passwords, keys and tokens in these tests are dummy values and grant no access."""

import base64
import json
import re
import textwrap

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tallyhouse.llm.key_formats import private_key
from tallyhouse.llm.secret_scan import (
    PATTERN_KINDS,
    find_secrets,
    redact_secrets,
    scan_secrets,
)
from tests.llm.support import EDGE_CASE_TEXTS, documents, generate_sentence
from tests.support import collect_sorted_tuples


def encode_der(tag: int, *parts: bytes) -> bytes:
    content = b"".join(parts)
    length = (
        bytes([len(content)])
        if len(content) < 128
        else b"\x82" + len(content).to_bytes(2, "big")
    )
    return bytes([tag]) + length + content


def integers(*numbers: int) -> bytes:
    return b"".join(
        encode_der(0x02, n.to_bytes(n.bit_length() // 8 + 1, "big")) for n in numbers
    )


def encode_ssh_fields(*fields: bytes) -> bytes:
    return b"".join(len(field).to_bytes(4, "big") + field for field in fields)


def encode_wrapped_base64(data: bytes, line_break: str = "\n") -> str:
    return line_break.join(textwrap.wrap(base64.b64encode(data).decode(), 64))


def encode_pem(data: bytes) -> str:
    return f"-----BEGIN PRIVATE KEY-----\n{encode_wrapped_base64(data)}\n-----END PRIVATE KEY-----\n"


def token(header: object, n_signature_bytes: int) -> str:
    parts = (
        json.dumps(header).encode(),
        b'{"sub": "nobody"}',
        bytes(range(n_signature_bytes)),
    )
    return ".".join(
        base64.urlsafe_b64encode(part).decode().rstrip("=") for part in parts
    )


def find_validated_secrets(text: str) -> list[tuple[str, str]]:
    spans = find_secrets(text)
    return [
        (kind, text[start:end])
        for kind, start, end in spans
        if kind not in PATTERN_KINDS
    ]


P = 3**200
Q = 5**150
FILLER = bytes(range(100, 132))
RSA_KEY = encode_der(0x30, integers(0, P * Q, 65537, P + Q, P, Q, 7, 8, 9))
ALGORITHM_IDENTIFIER = encode_der(0x30, encode_der(0x06, bytes.fromhex("2b6570")))
KEYS = {
    "rsa_key": RSA_KEY,
    "dsa_key": encode_der(0x30, integers(0, 2 * Q + 1, Q, 2, 3, 4)),
    "ec_key": encode_der(
        0x30,
        integers(1),
        encode_der(0x04, FILLER),
        encode_der(0xA0, encode_der(0x06, b"\x2b")),
    ),
    "pkcs8_key": encode_der(
        0x30,
        integers(0),
        ALGORITHM_IDENTIFIER,
        encode_der(0x04, encode_der(0x04, FILLER)),
    ),
    "encrypted_key": encode_der(
        0x30,
        encode_der(0x30, encode_der(0x06, bytes.fromhex("2a864886f70d01050d"))),
        encode_der(0x04, FILLER),
    ),
    "openssh_key": b"openssh-key-v1\0"
    + encode_ssh_fields(b"none", b"none", b"")
    + (1).to_bytes(4, "big")
    + encode_ssh_fields(
        encode_ssh_fields(b"ssh-ed25519", FILLER),
        b"samesame" + encode_ssh_fields(b"ssh-ed25519", FILLER),
    ),
}


@pytest.mark.parametrize("kind", KEYS)
def test_detects_exact_key_span_in_each_encoding(kind):
    key = KEYS[kind]
    encodings = [
        encode_wrapped_base64(key, line_break)
        for line_break in ("", " ", "\n", "\r\n  ", "\\n")
    ]
    for encoded in (*encodings, key.hex(), key.hex().upper()):
        assert find_validated_secrets(f"😀 key:\n{encoded}\nface the next line") == [
            (kind, encoded)
        ]


@pytest.mark.parametrize("kind", KEYS)
def test_rejects_truncated_keys(kind):
    assert not any(
        private_key(KEYS[kind][:length]) for length in range(len(KEYS[kind]))
    )


def test_validation_rejects_false_positives():
    public_key = encode_der(0x30, ALGORITHM_IDENTIFIER, encode_der(0x03, FILLER))
    bad_modulus_key = encode_der(
        0x30, integers(0, P * Q + 2, 65537, P + Q, P, Q, 7, 8, 9)
    )
    bad_checkint_key = KEYS["openssh_key"].replace(b"samesame", b"sameelse")
    for data in (
        public_key,
        bad_modulus_key,
        bad_checkint_key,
        b"\x30" + FILLER * 9,
        b'{"a": "b"}' * 9,
    ):
        assert find_validated_secrets(encode_pem(data)) == []
    for header, n_bytes in (
        ({"alg": "HS256"}, 33),
        ({"alg": "none"}, 32),
        ({"typ": "JWT"}, 32),
    ):
        assert find_validated_secrets(token(header, n_bytes)) == []


def test_detects_signed_jwts_and_base64_encoded_secrets():
    signed_jwt = token({"typ": "JWT", "alg": "ES256"}, 64)
    assert find_validated_secrets(f"Bearer {signed_jwt}.") == [
        ("signed_token", signed_jwt)
    ]
    for payload in (
        encode_pem(RSA_KEY),
        json.dumps({"private_key": encode_pem(RSA_KEY)}),
        signed_jwt,
    ):
        encoded = encode_wrapped_base64(payload.encode(), "")
        assert find_validated_secrets(f"tls.key: {encoded} end") == [
            ("encoded_secret", encoded)
        ]


def rewrap_base64(encoded: str, first_width: int, width: int) -> str:
    return "\n".join(
        [
            encoded[:first_width],
            *re.findall(f"[^=]{{1,{width}}}=*", encoded[first_width:]),
        ]
    )


@pytest.mark.parametrize(
    ("first", "width"), [(44, 64), (7, 64), (150, 150), (16, 16), (50, 41)]
)
@pytest.mark.parametrize(
    "before", ["", "key: ", "here it is ", "this is the blob\n", "a "]
)
def test_detects_secret_regardless_of_line_width_and_prefix(first, width, before):
    signed_jwt = token({"typ": "JWT", "alg": "ES256"}, 64)
    payloads = (
        json.dumps(
            {"name": "Zoë Müller", "private_key": encode_pem(RSA_KEY)},
            ensure_ascii=False,
        ),
        f"DEBUG=1\nSESSION={signed_jwt}\nPORT=80\n",
        signed_jwt,
    )
    cases = [
        ("rsa_key", encode_wrapped_base64(RSA_KEY, "")),
        ("rsa_key", RSA_KEY.hex()),
    ]
    cases += [
        ("encoded_secret", encode_wrapped_base64(payload.encode(), ""))
        for payload in payloads
    ]
    for kind, unwrapped in cases:
        encoded = rewrap_base64(unwrapped, first, width)
        assert find_validated_secrets(f"{before}{encoded}\nface the next line") == [
            (kind, encoded)
        ]


def test_detects_secret_after_binary_data():
    encoded = encode_wrapped_base64(bytes(range(256)) + encode_pem(RSA_KEY).encode())
    assert find_validated_secrets(f"archive: {encoded}.") == [
        ("encoded_secret", encoded)
    ]


@settings(deadline=None, database=None)
@given(st.sampled_from(list(KEYS.values())), st.integers(0, 60), st.binary(max_size=4))
def test_corrupted_keys_do_not_raise(key, offset, corrupt_bytes):
    find_secrets(
        encode_pem(key[:offset] + corrupt_bytes + key[offset + len(corrupt_bytes) :])
    )


@pytest.mark.parametrize(
    "line", [b"0" * 48, b'{"event": "opened", "by": "somebody at a desk."}']
)
def test_detects_key_after_many_encoded_lines(line):
    assert find_validated_secrets(
        f"{encode_wrapped_base64(line)}\n" * 50_000 + encode_wrapped_base64(RSA_KEY)
    ) == [("rsa_key", encode_wrapped_base64(RSA_KEY))]


TEXT_FRAGMENTS = [
    "token",
    "PassWd",
    "api_Key",
    "ſecret",
    "AKIA",
    "A1B2C3D4",
    "0a1b2c3d4e5f",
    "abc",
    "é😀",
]


@settings(max_examples=500, deadline=None, database=None)
@given(
    st.lists(st.sampled_from([*TEXT_FRAGMENTS, *"=: \"'.-"]), max_size=14).map("".join)
)
def test_pattern_secrets_are_leftmost_regex_matches_meeting_min_length(text):
    keywords = "password|passwd|secret|token|api_?key"
    assignment_pattern = rf"""(?ai)({keywords})["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
    rules = (assignment_pattern, 2, 6), ("AKIA[A-Z0-9]+", 0, 20), ("[0-9a-f]+", 0, 24)
    expected_spans = sorted(
        (match.start(group), rule_index, match.end(group))
        for rule_index, (pattern, group, min_length) in enumerate(rules)
        for match in re.finditer(pattern, text)
        if len(match[group]) >= min_length
    )
    assert find_secrets(text) == [
        (PATTERN_KINDS[rule_index], start, end)
        for start, rule_index, end in expected_spans
    ]


def test_scans_full_text_of_every_row(spark):
    long_text = generate_sentence(1, 100_000)
    rows = [
        (None, "😀 token = '" + "ab" * 12),
        *[(1, f"{long_text} AKIA{'X' * 16}")] * 2,
    ]
    scanned_df = scan_secrets(documents(spark, [*rows, *enumerate(EDGE_CASE_TEXTS, 2)]))
    assert collect_sorted_tuples(scanned_df) == [
        (None, [("assign", 11, 35), ("hex", 11, 35)]),
        *[(1, [("access", len(long_text) + 1, len(long_text) + 21)])] * 2,
        *((doc_id, []) for doc_id, _ in enumerate(EDGE_CASE_TEXTS, 2)),
    ]


def test_redacts_all_secrets_and_preserves_clean_rows(spark):
    texts = [
        f"a password=x{'0' * 30}y b\n{encode_pem(RSA_KEY)}",
        "password=short",
        None,
    ]
    docs_df = documents(spark, texts).withColumn("n_chars", F.lit(-1))
    redacted_text = "a password=[SECRET] b\n" + encode_pem(RSA_KEY).replace(
        encode_wrapped_base64(RSA_KEY), "[SECRET]"
    )
    assert collect_sorted_tuples(redact_secrets(docs_df)) == [
        (0, redacted_text, len(redacted_text)),
        (1, texts[1], -1),
        (2, None, -1),
    ]
    assert find_secrets(redacted_text) == []
