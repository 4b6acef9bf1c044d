"""Card masking, password policy checks and password hashing for account records."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablewarden.functions.secrets import (
    DEFAULT_HASH_COST,
    hash_password,
    mask_prefix,
    check_password_rules,
    verify_password,
)
from tablewarden.operators.skew import repartition_for_cpu

MIN_PASSWORD_LENGTH = 8


def masked_accounts(accounts: DataFrame) -> DataFrame:
    """Return the accounts without passwords, masking all but the prefix of each card number."""
    return accounts.select(
        "account_seq",
        "customer_id",
        mask_prefix(F.col("card_number")).alias("masked_card"),
    )


def check_password_policy(
    accounts: DataFrame, min_length: int = MIN_PASSWORD_LENGTH
) -> DataFrame:
    """Flag each account's password policy violations. The output excludes the password."""
    violations = check_password_rules(F.col("plain_password"), min_length)
    flagged = accounts.select(
        "account_seq",
        *[violation.alias(name) for name, violation in violations.items()],
    )
    return flagged.withColumn("compliant", ~F.greatest(*violations))


def hash_credentials(accounts: DataFrame, cost: int = DEFAULT_HASH_COST) -> DataFrame:
    """Replace each password with a slow, salted hash. The result should be written only once."""
    password_hash = hash_password(F.col("plain_password"), cost).alias("password_hash")
    return repartition_for_cpu(accounts, "account_seq").select(
        "account_seq", "customer_id", password_hash
    )


def check_credentials(credentials: DataFrame, accounts: DataFrame) -> DataFrame:
    """Check each stored hash against the correct password and an incorrect one, before the plaintext is discarded."""
    password = F.col("plain_password")
    stored_hash = F.col("password_hash")
    with_plaintext = credentials.join(
        accounts.select("account_seq", "plain_password"), "account_seq", "left"
    )
    return repartition_for_cpu(
        with_plaintext, "account_seq", credentials.count()
    ).select(
        *credentials.columns,
        verify_password(password, stored_hash).alias("accepts_own"),
        verify_password(F.concat(F.lit("x"), password), stored_hash).alias(
            "accepts_wrong"
        ),
    )
