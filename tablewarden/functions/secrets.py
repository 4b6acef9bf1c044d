"""Data masking, password validation and salted scrypt hashing."""

import base64
import ctypes
import hashlib
import hmac
import os
from collections.abc import Callable
from ctypes.util import find_library

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from tablewarden.functions.text import WORD_CHARACTERS

# The scrypt work factor is 2**cost. At 10 a hash takes a few milliseconds, similar to bcrypt at cost 6.
# Each increment doubles time and memory; use 15 or more for production credentials.
DEFAULT_HASH_COST = 10
MAX_HASH_COST = 20
BLOCK_SIZE = 8
SALT_BYTES = 16
DIGEST_BYTES = 32
MEMORY_LIMIT = 2**31 - 1


def mask_prefix(value: Column, keep: int = 4, suffix: str = "****") -> Column:
    """Replace everything after the first ``keep`` characters with a fixed suffix, which also hides the length."""
    return F.concat(F.left(value, F.lit(keep)), F.lit(suffix))


def check_password_rules(password: Column, min_length: int) -> dict[str, Column]:
    """Return one flag per password rule, true where it is violated. Null is treated as an empty string."""
    text = F.coalesce(password, F.lit(""))
    return {
        "too_short": F.length(text) < min_length,
        "lacks_upper": ~text.rlike(r"\p{Lu}"),
        "lacks_lower": ~text.rlike(r"\p{Ll}"),
        "lacks_special": ~text.rlike(f"[^{WORD_CHARACTERS}]"),
    }


def _make_scrypt() -> Callable[[bytes, bytes, int, int, int], bytes]:
    """Build a scrypt function that uses libsodium if available, or the slower but equivalent ``hashlib``.

    Returns a closure, like ``_make_hasher``. Executors load the library lazily, as its handle cannot be pickled.
    """
    load_attempted, sodium_scrypt = False, None

    def load_sodium() -> Callable[..., int] | None:
        if (path := find_library("sodium")) is None:
            return None
        try:
            sodium = ctypes.CDLL(path)
            func = sodium.crypto_pwhash_scryptsalsa208sha256_ll
        except (OSError, AttributeError):
            return None
        buffer_types = [ctypes.c_char_p, ctypes.c_size_t]
        func.argtypes = [
            *buffer_types,
            *buffer_types,
            ctypes.c_uint64,
            ctypes.c_uint32,
            ctypes.c_uint32,
            *buffer_types,
        ]
        return func if sodium.sodium_init() >= 0 else None

    def scrypt(
        secret: bytes, salt: bytes, cost: int, block_size: int, parallelism: int
    ) -> bytes:
        nonlocal load_attempted, sodium_scrypt
        if not load_attempted:
            load_attempted, sodium_scrypt = True, load_sodium()
        # libsodium takes no memory limit, so use it only with parameters known to stay within MEMORY_LIMIT.
        if sodium_scrypt and (block_size, parallelism) == (BLOCK_SIZE, 1):
            digest = ctypes.create_string_buffer(DIGEST_BYTES)
            if (
                sodium_scrypt(
                    secret,
                    len(secret),
                    salt,
                    len(salt),
                    2**cost,
                    BLOCK_SIZE,
                    1,
                    digest,
                    DIGEST_BYTES,
                )
                == 0
            ):
                return digest.raw
        return hashlib.scrypt(
            secret,
            salt=salt,
            n=2**cost,
            r=block_size,
            p=parallelism,
            maxmem=MEMORY_LIMIT,
            dklen=DIGEST_BYTES,
        )

    return scrypt


def _make_hasher(cost: int) -> Callable[[bytes], str]:
    """Build a hashing closure that is serialized with the task, so executors do not need this package."""
    if not 1 <= cost <= MAX_HASH_COST:
        raise ValueError(f"cost must be between 1 and {MAX_HASH_COST}, not {cost}")
    scrypt = _make_scrypt()

    def hash_secret(secret: bytes) -> str:
        salt = os.urandom(SALT_BYTES)
        digest = scrypt(secret, salt, cost, BLOCK_SIZE, 1)
        encoded = [
            base64.b64encode(part).decode().rstrip("=") for part in (salt, digest)
        ]
        return "$".join(["", "scrypt", f"ln={cost},r={BLOCK_SIZE},p=1", *encoded])

    return hash_secret


def hash_password(password: Column, cost: int = DEFAULT_HASH_COST) -> Column:
    """Hash passwords as ``$scrypt$ln=<cost>,r=8,p=1$<salt>$<digest>`` with a random salt per row.

    Nulls are preserved. Every evaluation generates new salts, so write the result before reusing it.
    """
    hash_secret = _make_hasher(cost)

    @F.arrow_udf("string")
    def hash_batch(secrets: pa.Array) -> pa.Array:
        return pa.array(
            [
                None if secret is None else hash_secret(secret)
                for secret in secrets.to_pylist()
            ],
            pa.string(),
        )

    return hash_batch.asNondeterministic()(password.cast("binary"))


def hash_shared_password(
    password: str, row_key: Column, cost: int = DEFAULT_HASH_COST
) -> Column:
    """Hash one password for every row, like ``hash_password``, without exposing it in query plans or Spark logs."""
    hash_secret = _make_hasher(cost)
    secret = password.encode()

    @F.arrow_udf("string")
    def hash_batch(keys: pa.Array) -> pa.Array:
        return pa.array([hash_secret(secret) for _ in range(len(keys))], pa.string())

    return hash_batch.asNondeterministic()(row_key)


def verify_password(password: Column, stored_hash: Column) -> Column:
    """Check whether ``password`` matches ``stored_hash``. Return null if either is null.

    The cost is read from the hash, so hashes created with older settings still verify. A malformed
    hash never matches.
    """
    scrypt = _make_scrypt()

    def verify_secret(secret: bytes, hash_string: str) -> bool:
        try:
            _, scheme, params, *encoded = hash_string.split("$")
            cost, block_size, parallelism = (
                int(param.partition("=")[2]) for param in params.split(",")
            )
            salt, expected = (base64.b64decode(part + "==") for part in encoded)
            if scheme != "scrypt" or not 1 <= cost <= MAX_HASH_COST:
                return False
            digest = scrypt(secret, salt, cost, block_size, parallelism)
        except (TypeError, ValueError):
            return False
        return hmac.compare_digest(digest, expected)

    @F.arrow_udf("boolean")
    def verify_batch(secrets: pa.Array, hashes: pa.Array) -> pa.Array:
        pairs = zip(secrets.to_pylist(), hashes.to_pylist())
        return pa.array(
            [None if None in pair else verify_secret(*pair) for pair in pairs],
            pa.bool_(),
        )

    return verify_batch(password.cast("binary"), stored_hash)
