import pytest
from dialbook.sources.database import CONNECTIONS_SETTING, Database
from tests.helpers import create_df


@pytest.fixture
def database(spark):
    return Database.of_session(spark)


def test_connection_count_is_read_from_session_config(spark):
    session = spark.newSession()
    session.conf.set(CONNECTIONS_SETTING, "12")
    df = create_df(spark, "k string", [(f"{n}",) for n in range(99)])
    assert (
        Database.of_session(session).stage(df, "people", "k").rdd.getNumPartitions()
        == 12
    )
