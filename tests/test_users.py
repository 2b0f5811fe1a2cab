import re
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from dialbook import jobs, tables
from dialbook.functions.passwords import bcrypt_hash, bcrypt_matches, random_password
from dialbook.plans.users.credentials import dry_run_credentials
from dialbook.sources.warehouse import Warehouse
from tests.helpers import to_multiset, create_df, records, read_table_rows, write_tables

PASSWORD_POLICY_PATTERN = re.compile(
    r"(?=.{10}\Z)(?=.*[A-Z])(?=.*[a-z])(?=.*\d)[A-Za-z\d]+[%@$&][A-Za-z\d]*"
)


def test_passwords_meet_policy_with_symbol_in_any_position_but_first(spark):
    passwords = [
        row[0] for row in spark.range(2000).select(random_password()).collect()
    ]
    assert all(PASSWORD_POLICY_PATTERN.fullmatch(password) for password in passwords)
    assert len(set(passwords)) == 2000
    assert {re.search("[%@$&]", password).start() for password in passwords} == set(
        range(1, 10)
    )


def test_bcrypt_matches_published_test_vector(spark):
    # A public test vector from the crypt_blowfish library, not a real credential.
    known_hash = "$2a$05$CCCCCCCCCCCCCCCCCCCCC.VGOzA784oUp/Z0DY336zx7pLYAy0lwK"
    cases = [
        ("U*U*", known_hash),
        ("U*U", known_hash),
        (None, known_hash),
        ("U*U*", known_hash[:-1]),
    ]
    cases_df = create_df(spark, "p string, h string", cases).coalesce(1)
    results = cases_df.select(bcrypt_matches(F.col("p"), F.col("h"))).collect()
    assert [row[0] for row in results] == [True, False, False, False]


def test_bcrypt_cost_defaults_to_twelve_and_is_validated(spark):
    assert (
        spark.range(1)
        .select(bcrypt_hash(F.lit("made-up")))
        .first()[0]
        .startswith("$2b$12$")
    )
    with pytest.raises(ValueError, match="4 to 31"):
        bcrypt_hash(F.lit("made-up"), cost=3)


def test_every_user_gets_new_password_matching_its_hash(spark, source):
    issued_df = dry_run_credentials(spark, source)
    hash_matches = bcrypt_matches(F.col("contrasena"), F.col("contrasena_encriptada"))
    rows = records(issued_df.withColumn("works", hash_matches))
    users = read_table_rows(source, tables.USERS)
    assert sorted(row["id_usuario"] for row in rows) == sorted(
        u["id_usuario"] for u in users
    )
    assert all(
        row["works"] and row["contrasena_encriptada"][:7] == "$2b$04$" for row in rows
    )
    assert len({row["contrasena_encriptada"][:29] for row in rows}) == len(users)
    assert issued_df.join(dry_run_credentials(spark, source), "contrasena").isEmpty()


def test_only_users_without_valid_hash_get_credentials(spark, awkward, destination):
    missing_hash_df = (
        jobs.audit_password_hashes(spark, awkward)
        .filter("cost IS NULL")
        .select("id_usuario")
    )
    result_df = jobs.provision_missing_credentials(spark, awkward, destination, cost=4)
    assert to_multiset(result_df.filter("issued").select("id_usuario")) == to_multiset(
        missing_hash_df
    )
    verified_df = jobs.verify_new_credentials(spark, awkward, destination)
    assert to_multiset(verified_df) == to_multiset(
        missing_hash_df.withColumn("works", F.lit(True))
    )

    hash_columns = ["id_usuario", "contrasena_encriptada"]
    before_df = Warehouse(spark, awkward).read(tables.USERS)
    after_df = Warehouse(spark, awkward, destination).read(tables.USERS)
    assert after_df.columns == before_df.columns
    assert to_multiset(after_df.select(*hash_columns)) == to_multiset(
        result_df.select(*hash_columns)
    )
    assert to_multiset(
        result_df.filter("NOT issued").select(*hash_columns)
    ) < to_multiset(before_df.select(*hash_columns))
    headers = {
        path.read_text().partition("\n")[0] for path in Path(destination).rglob("*.csv")
    }
    assert headers == {"id_usuario,contrasena,contrasena_encriptada"}

    rerun_df = jobs.provision_missing_credentials(spark, awkward, destination, cost=4)
    assert rerun_df.filter("issued").isEmpty()
    assert to_multiset(
        jobs.verify_new_credentials(spark, awkward, destination)
    ) == to_multiset(verified_df)


def test_reprovisioning_leaves_one_password_per_user_on_disk(
    spark, tmp_path, destination
):
    source = write_tables(tmp_path, usuarios=[(1,), (2,), (3,)])
    for _ in range(2):
        jobs.provision_credentials(spark, source, destination, cost=4)
    assert (
        sum(path.read_text().count("$2b$") for path in Path(destination).rglob("*.csv"))
        == 3
    )
