"""Issue passwords to users and audit their stored hashes.

Passwords are generated inside tasks and written directly to the export. They are never logged,
embedded in a query plan or stored in the user table.
"""

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dialbook import tables
from dialbook.functions.passwords import (
    DEFAULT_COST,
    bcrypt_hash,
    bcrypt_matches,
    hash_cost,
    hash_salt,
    is_bcrypt_hash,
    random_password,
)
from dialbook.operators.dedup import keep_last
from dialbook.operators.filters import first_match
from dialbook.operators.joins import skew_safe_join
from dialbook.operators.mutations import update_by_key
from dialbook.operators.sizing import materialize_unless_broadcastable
from dialbook.sources.csv_files import add_csv, read_export, write_csv
from dialbook.sources.warehouse import Warehouse

CREDENTIALS_EXPORT = "credentials"
NEW_CREDENTIALS_EXPORT = "new_credentials"

# The minimum bcrypt cost factor: suitable for a dry run, too weak for real accounts.
DRY_RUN_COST = 4

# Work doubles with each cost increment. This is about 250 hashes at cost 12, roughly a minute.
_WORK_PER_TASK = 1 << 20

_HASH_COLUMN = "contrasena_encriptada"
_EXPORT_SCHEMA = f"id_usuario bigint, contrasena string, {_HASH_COLUMN} string"


def issue_credentials(
    users_df: DataFrame, folder: str, cost: int = DEFAULT_COST, *, replace: bool = True
) -> DataFrame:
    """Export a new password and its hash for each user as CSV, and return the exported rows.

    Password generation is non-deterministic, so the export is the source of truth for all later
    steps. If ``replace`` is true it supersedes earlier exports in the folder; otherwise it is
    appended to them.
    """
    password_hash = bcrypt_hash(F.col("contrasena"), cost)
    credentials_df = (
        _repartition_for_hashing(users_df.select("id_usuario"), cost)
        .withColumn("contrasena", random_password())
        .withColumn(_HASH_COLUMN, password_hash)
    )
    (write_csv if replace else add_csv)(credentials_df, folder)
    return read_export(users_df.sparkSession, folder, _EXPORT_SCHEMA)


def _repartition_for_hashing(df: DataFrame, cost: int) -> DataFrame:
    """Repartition by estimated hashing work, since Spark sizes tasks by bytes, not CPU cost."""
    num_tasks = math.ceil(df.count() * 2**cost / _WORK_PER_TASK)
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(max(num_tasks, num_cores), "id_usuario")


def hash_findings(users_df: DataFrame) -> DataFrame:
    """Return each user's hash status, cost and count of users sharing its salt, but no hashes."""
    stored_hash = F.col(_HASH_COLUMN)
    failure_conditions = {
        "absent": stored_hash.isNull() | (stored_hash == ""),
        "malformed": ~is_bcrypt_hash(stored_hash),
        "weak": hash_cost(stored_hash) < DEFAULT_COST,
    }
    classified_df = users_df.select(
        "id_usuario",
        first_match(failure_conditions, "ok").alias("status"),
        hash_cost(stored_hash).alias("cost"),
        hash_salt(stored_hash).alias("salt"),
    )
    reused_salts_df = materialize_unless_broadcastable(
        classified_df.groupBy("salt").count().filter("count > 1")
    )
    salt_users = F.when(F.isnotnull("salt"), F.coalesce("count", F.lit(1)))
    return skew_safe_join(classified_df, reused_salts_df, ["salt"]).select(
        "id_usuario", "status", "cost", salt_users.alias("salt_users")
    )


def provision_credentials(
    spark: SparkSession,
    source: str,
    destination: str | None = None,
    *,
    cost: int = DEFAULT_COST,
) -> DataFrame:
    """Issue a random password and its bcrypt hash for every user, and export them as CSV."""
    warehouse = Warehouse(spark, source, destination)
    folder = warehouse.folder(CREDENTIALS_EXPORT)
    return issue_credentials(warehouse.read(tables.USERS), folder, cost)


def provision_missing_credentials(
    spark: SparkSession,
    source: str,
    destination: str | None = None,
    *,
    cost: int = DEFAULT_COST,
) -> DataFrame:
    """Issue credentials to users without a valid hash, and store their hashes in the user table.

    The export is written first, so a failure cannot leave an account with an unrecorded password.
    It is appended to the exports of earlier runs, whose passwords remain valid.
    """
    warehouse = Warehouse(spark, source, destination)
    users_df = warehouse.read(tables.USERS)
    missing_hash_df = users_df.filter(~is_bcrypt_hash(F.col(_HASH_COLUMN)))
    folder = warehouse.folder(NEW_CREDENTIALS_EXPORT)
    issued_df = issue_credentials(missing_hash_df, folder, cost, replace=False)
    updated_users_df = update_by_key(
        users_df, issued_df.drop("contrasena"), ["id_usuario"]
    )
    return (
        warehouse.replace(tables.USERS, updated_users_df)
        .join(issued_df.drop(_HASH_COLUMN), "id_usuario", "left")
        .select(
            "id_usuario",
            F.isnotnull("contrasena").alias("issued"),
            "contrasena",
            _HASH_COLUMN,
        )
    )


def verify_new_credentials(
    spark: SparkSession, source: str, destination: str | None = None
) -> DataFrame:
    """Verify each user's latest new password against the stored hash before it is distributed."""
    warehouse = Warehouse(spark, source, destination)
    folder = warehouse.folder(NEW_CREDENTIALS_EXPORT)
    all_exports_df = read_export(spark, folder, _EXPORT_SCHEMA, all_editions=True)
    latest_df = keep_last(
        all_exports_df.select("*", "_metadata.file_path"), ["id_usuario"], ["file_path"]
    )
    logins_df = latest_df.drop(_HASH_COLUMN).join(
        warehouse.read(tables.USERS), "id_usuario", "left"
    )
    password_matches = bcrypt_matches(F.col("contrasena"), F.col(_HASH_COLUMN))
    return _repartition_for_hashing(logins_df, DEFAULT_COST).select(
        "id_usuario", password_matches.alias("works")
    )


def dry_run_credentials(spark: SparkSession, source: str) -> DataFrame:
    """Run :func:`provision_credentials` with low-cost hashes, writing to a scratch folder."""
    return provision_credentials(spark, source, cost=DRY_RUN_COST)


def dry_run_missing_credentials(spark: SparkSession, source: str) -> DataFrame:
    """Run :func:`provision_missing_credentials` with low-cost hashes, in a scratch folder."""
    return provision_missing_credentials(spark, source, cost=DRY_RUN_COST)


def audit_password_hashes(
    spark: SparkSession, source: str, destination: str | None = None
) -> DataFrame:
    """Flag users whose stored hash is missing, malformed or weak, or reuses a salt.

    The ``status`` is ``absent``, ``malformed``, ``weak`` (cost below 12) or ``ok``. A
    ``salt_users`` value above 1 indicates salt reuse.
    """
    return hash_findings(Warehouse(spark, source, destination).read(tables.USERS))
