import inspect
from pathlib import Path

import pytest

from dialbook import cli
from dialbook.plans.events import sql
from dialbook.sample_feed import SAMPLE_KEY
from tests.helpers import to_multiset, run_sql


@pytest.fixture(autouse=True)
def use_the_test_session(spark, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda: spark)


def test_streaming_job_reads_signing_key_from_file(
    spark, awkward, tmp_path, destination
):
    key_file = tmp_path / "key"
    result_path = str(tmp_path / "result")
    key_file.write_text(f"{SAMPLE_KEY}\n")
    options = [
        "--key-file",
        str(key_file),
        "--files-per-batch",
        "5",
        "--result",
        result_path,
    ]
    cli.main(["ingest_signed_events", awkward, destination, *options])
    assert to_multiset(spark.read.parquet(result_path)) == to_multiset(
        run_sql(awkward, sql.ACCEPTED_EVENTS)
    )


def test_passwords_are_exported_but_not_printed(awkward, destination, capfd):
    cli.main(["provision_credentials", awkward, destination, "--cost", "4"])
    output = "".join(capfd.readouterr())
    lines = [
        line
        for p in Path(destination).rglob("*.csv")
        for line in p.read_text().split()[1:]
    ]
    assert lines and "id_usuario" in output
    assert not any(line.split(",")[1] in output for line in lines)


def test_purge_requires_campaign_argument(awkward, capsys):
    with pytest.raises(SystemExit):
        cli.main(["purge_campaign", awkward])
    assert "--campaign" in capsys.readouterr().err
