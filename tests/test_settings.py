"""Cluster settings are valid Spark settings."""

from feedlens.settings import cluster_settings


def test_cluster_settings_apply(spark):
    settings = cluster_settings(4000)
    assert int(settings["spark.sql.shuffle.partitions"]) >= 12000
    for key in ("spark.sql.adaptive.enabled", "spark.sql.adaptive.skewJoin.enabled",
                "spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition"):
        old = spark.conf.get(key)
        spark.conf.set(key, settings[key])
        assert spark.conf.get(key) == settings[key]
        spark.conf.set(key, old)
