"""Check that tables that scale with team count are not broadcast, even if estimated to be small."""

import pytest

from courtledger.models import queries


@pytest.fixture
def no_broadcasts(spark):
    """Return a session with a high auto-broadcast threshold that fails on any table broadcast."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "1g")
    session.conf.set("spark.sql.maxBroadcastTableSize", "1")
    return session


def test_team_form_features_are_not_broadcast(no_broadcasts, sample):
    assert queries.home_win_forecast(no_broadcasts, sample.folder).collect()


def test_team_strength_ratings_are_not_broadcast(no_broadcasts, sample):
    assert queries.team_strength_ratings(no_broadcasts, sample.folder).collect()
