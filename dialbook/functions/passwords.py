"""Random password generation and bcrypt hashing.

Spark has neither a secure random source nor bcrypt, so both run in pandas UDFs. Hashing uses the
``bcrypt`` package if it is installed on the executors and falls back to the system's libxcrypt.
"""

import ctypes
import ctypes.util
import hmac
import secrets
import string
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

# Password policy: ten characters with exactly one symbol, which is never the first character.
PASSWORD_LENGTH = 10
SYMBOLS = "%@$&"
REQUIRED_CLASSES = (string.ascii_uppercase, string.ascii_lowercase, string.digits)

DEFAULT_COST = 12

_BCRYPT_HASH_PATTERN = r"\A\$2[aby]\$(0[4-9]|[12][0-9]|3[01])\$[./A-Za-z0-9]{53}\z"
_SALT_ALPHABET = "./" + string.ascii_uppercase + string.ascii_lowercase + string.digits


def is_bcrypt_hash(value: Column) -> Column:
    """Return whether the value is a well-formed bcrypt hash. Never returns null."""
    return F.coalesce(value.rlike(_BCRYPT_HASH_PATTERN), F.lit(False))


def hash_cost(value: Column) -> Column:
    """Extract the cost factor from a bcrypt hash, or return null if it is malformed."""
    return F.when(is_bcrypt_hash(value), F.substring(value, 5, 2).try_cast("bigint"))


def hash_salt(value: Column) -> Column:
    """Extract the salt from a bcrypt hash, or return null if it is malformed."""
    return F.when(is_bcrypt_hash(value), F.substring(value, 8, 22))


def random_password(length: int = PASSWORD_LENGTH) -> Column:
    """Generate a password per row. Every action regenerates it, so write it out before use."""
    if length <= len(REQUIRED_CLASSES):
        raise ValueError(f"a password of {length} characters cannot meet the policy")

    @F.pandas_udf("string")
    def generate_passwords(lengths: pd.Series) -> pd.Series:
        return lengths.map(_generate_password)

    return generate_passwords.asNondeterministic()(F.lit(length))


def bcrypt_hash(password: Column, cost: int = DEFAULT_COST) -> Column:
    """Hash the password with a new random salt. Nulls are preserved."""
    if not 4 <= cost <= 31:
        raise ValueError(f"bcrypt cost must be from 4 to 31, not {cost}")

    @F.pandas_udf("string")
    def hash_passwords(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        hashpw = _load_bcrypt()
        for passwords in batches:
            yield passwords.map(
                lambda plaintext: hashpw(
                    plaintext.encode(), _generate_salt(cost)
                ).decode(),
                na_action="ignore",
            )

    return hash_passwords.asNondeterministic()(password)


def bcrypt_matches(password: Column, hashed: Column) -> Column:
    """Return whether ``hashed`` is a valid bcrypt hash of ``password``. Never returns null."""

    @F.pandas_udf("boolean")
    def verify_passwords(
        batches: Iterator[tuple[pd.Series, pd.Series]],
    ) -> Iterator[pd.Series]:
        hashpw = _load_bcrypt()

        def verify(plaintext: str | None, expected: str | None) -> bool:
            if pd.isna(plaintext) or pd.isna(expected) or "\0" in plaintext:
                return False
            return hmac.compare_digest(
                hashpw(plaintext.encode(), expected.encode()).decode(), expected
            )

        for passwords, hashes in batches:
            yield pd.Series(map(verify, passwords, hashes), dtype=bool)

    return verify_passwords(password, F.when(is_bcrypt_hash(hashed), hashed))


def _generate_password(length: int) -> str:
    """Generate a password by rejection sampling, so all valid passwords are equally likely."""
    alphabet = "".join(REQUIRED_CLASSES)
    while True:
        candidate = "".join(secrets.choice(alphabet) for _ in range(length - 1))
        if all(
            set(candidate).intersection(char_class) for char_class in REQUIRED_CLASSES
        ):
            symbol_index = 1 + secrets.randbelow(len(candidate))
            return (
                candidate[:symbol_index]
                + secrets.choice(SYMBOLS)
                + candidate[symbol_index:]
            )


def _generate_salt(cost: int) -> bytes:
    """Generate a bcrypt prefix with a 128-bit salt: 21 six-bit characters and one two-bit."""
    salt = [secrets.choice(_SALT_ALPHABET) for _ in range(21)]
    return (
        f"$2b${cost:02d}${''.join(salt)}{secrets.choice(_SALT_ALPHABET[::16])}".encode()
    )


def _load_bcrypt() -> Callable[[bytes, bytes], bytes]:
    try:
        from bcrypt import hashpw
    except ImportError:
        return _load_system_bcrypt()
    return hashpw


def _load_system_bcrypt() -> Callable[[bytes, bytes], bytes]:
    install_hint = "install the bcrypt package on the executors"
    library = ctypes.util.find_library("crypt")
    if library is None:
        raise RuntimeError(f"this system has no crypt library; {install_hint}")
    crypt = ctypes.CDLL(library).crypt
    crypt.argtypes = (ctypes.c_char_p, ctypes.c_char_p)
    crypt.restype = ctypes.c_char_p

    def hashpw(password: bytes, salt: bytes) -> bytes:
        if b"\0" in password:
            raise ValueError("a password may not contain a NUL character")
        hashed = crypt(password, salt)
        if not hashed or not hashed.startswith(b"$2"):
            raise RuntimeError(
                f"this system's crypt library gave no bcrypt hash; {install_hint}"
            )
        return hashed

    return hashpw
