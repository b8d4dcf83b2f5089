from contextlib import ExitStack

from tillmark.session import default_setting

CONFIG_KEY = "spark.sql.files.maxRecordsPerFile"


def test_default_setting_persists_until_last_overlapping_context_exits(spark):
    with ExitStack() as stack:
        with default_setting(spark, CONFIG_KEY, "5"):
            stack.enter_context(default_setting(spark, CONFIG_KEY, "5"))
        assert spark.conf.get(CONFIG_KEY) == "5"
    assert spark.conf.get(CONFIG_KEY, None) is None


def test_default_setting_does_not_override_session_config(spark):
    other_session = spark.newSession()
    other_session.conf.set(CONFIG_KEY, "9")
    with default_setting(spark, CONFIG_KEY, "5"), default_setting(
        other_session, CONFIG_KEY, "5"
    ):
        assert other_session.conf.get(CONFIG_KEY) == "9"
    assert other_session.conf.get(CONFIG_KEY) == "9"
