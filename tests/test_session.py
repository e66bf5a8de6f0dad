"""The shared working folder comes from the session; every run gets its own folder."""

from __future__ import annotations

from delaylens.session import DEFAULT_CONF, run_dir, shared_dir


def test_shared_folder_is_the_checkpoint_folder(spark):
    assert shared_dir(spark) == spark.sparkContext.getCheckpointDir().rstrip("/")


def test_run_folders_are_new_each_time(spark):
    a, b = run_dir(spark, "lake"), run_dir(spark, "lake")
    assert a != b and a.startswith(shared_dir(spark)) and b.startswith(shared_dir(spark))


def test_default_settings_are_in_force(spark):
    for key in ("spark.sql.adaptive.enabled", "spark.sql.session.timeZone"):
        assert spark.conf.get(key) == DEFAULT_CONF[key]
