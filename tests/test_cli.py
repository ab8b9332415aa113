"""The jobs' command line: parallel database reads and the session's settings."""

from datetime import datetime

from eventloom.plans import cli

ARGS = ["historic", "--run-date", "2024-01-15", "--warehouse", "w", "--staging", "s"]


def test_ranges_reach_the_database_reader(monkeypatch):
    calls = []
    monkeypatch.setattr(cli.jdbc, "read_source_table", lambda spark, options: calls.append(options))
    source = ["--jdbc-url", "jdbc:x", "--ranges", "16", "--range-from", "2023-11-13", "--range-to", "2024-01-15T09:00"]
    cli._source(None, cli.parse_args(ARGS + source))
    assert calls[0]["partitionColumn"] == "event_time" and calls[0]["numPartitions"] == "16"
    assert datetime.fromisoformat(calls[0]["upperBound"]) == datetime(2024, 1, 15, 9)


def test_object_store_settings_reach_the_session(monkeypatch):
    # Made-up keys.
    monkeypatch.setenv("EVENTLOOM_S3_ACCESS_KEY", "key")
    monkeypatch.setenv("EVENTLOOM_S3_SECRET_KEY", "word")
    settings = cli.session_settings(cli.parse_args(ARGS + ["--feed", "f", "--s3-endpoint", "http://store"]))
    assert settings["spark.hadoop.fs.s3a.endpoint"] == "http://store"
    assert settings["spark.hadoop.fs.s3a.secret.key"] == "word"
    assert settings["spark.sql.adaptive.enabled"] == "true"
