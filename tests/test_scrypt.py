"""Tests that libsodium and hashlib produce identical scrypt hashes. All passwords are synthetic."""

import base64
import hashlib
from ctypes.util import find_library
from unittest import mock

import pytest

from tablewarden.functions import secrets
from tests.support import frame, collect_sorted

PASSWORDS = [b"", "şifre😀".encode(), b"a\0b", b"long" * 500]


def compute_reference_hash(password, salt, cost, block_size=8, parallelism=1):
    digest = hashlib.scrypt(
        password, salt=salt, n=2**cost, r=block_size, p=parallelism, dklen=32
    )
    encoded = "$".join(
        base64.b64encode(part).decode().rstrip("=") for part in (salt, digest)
    )
    return f"$scrypt$ln={cost},r={block_size},p={parallelism}${encoded}"


def assert_hashes_match_reference(cost, hashlib_calls):
    with mock.patch.object(hashlib, "scrypt", wraps=hashlib.scrypt) as scrypt_spy:
        hashes = list(map(secrets._make_hasher(cost), PASSWORDS))
    assert scrypt_spy.call_count == hashlib_calls
    for password, stored_hash in zip(PASSWORDS, hashes):
        assert stored_hash == compute_reference_hash(
            password, base64.b64decode(stored_hash.split("$")[3] + "=="), cost
        )


@pytest.mark.parametrize("cost", [1, secrets.DEFAULT_HASH_COST, 14])
def test_uses_libsodium_when_installed(cost):
    assert_hashes_match_reference(
        cost, hashlib_calls=0 if find_library("sodium") else len(PASSWORDS)
    )


@pytest.mark.parametrize(
    "found",
    [None, "no-such-library", find_library("c")],
    ids=["absent", "broken", "no_scrypt"],
)
def test_falls_back_to_hashlib_when_libsodium_is_unavailable(found):
    with mock.patch.object(
        secrets, "find_library", return_value=found
    ) as mock_find_library:
        assert_hashes_match_reference(
            secrets.DEFAULT_HASH_COST, hashlib_calls=len(PASSWORDS)
        )
    mock_find_library.assert_called_once()


def test_falls_back_to_hashlib_when_libsodium_call_fails():
    mock_sodium = mock.Mock(
        **{
            "sodium_init.return_value": 0,
            "crypto_pwhash_scryptsalsa208sha256_ll.return_value": -1,
        }
    )
    with mock.patch.object(secrets, "find_library"), mock.patch(
        "ctypes.CDLL", return_value=mock_sodium
    ):
        assert_hashes_match_reference(
            secrets.DEFAULT_HASH_COST, hashlib_calls=len(PASSWORDS)
        )


def test_verifies_external_hashes_within_memory_limit(spark):
    scrypt_params = [(b"\0salt", 10), (b"", 4), (b"salt", 4, 2), (b"salt", 4, 8, 3)]
    valid_cases = [
        (password, compute_reference_hash(password, *params), True)
        for password in PASSWORDS
        for params in scrypt_params
    ]
    invalid_cases = [
        (password + b"x", stored_hash, False)
        for password, stored_hash, _ in valid_cases
    ]
    over_limit_case = (
        b"",
        compute_reference_hash(b"", b"salt", 10).replace("r=8", "r=1000000"),
        False,
    )
    df = frame(
        spark,
        "password binary, stored string, expected boolean",
        [*valid_cases, *invalid_cases, over_limit_case],
    )
    results = collect_sorted(
        df, "expected", secrets.verify_password(df.password, df.stored)
    )
    assert results == [(False, False)] * (len(invalid_cases) + 1) + [
        (True, True)
    ] * len(valid_cases)
