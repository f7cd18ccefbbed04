"""Session helpers: settings, the shared folder and shipping the package to executors."""

from __future__ import annotations

from tripflow import session


def test_configure_pins_utc_and_adaptive(spark):
    session.configure(spark)
    assert spark.conf.get("spark.sql.session.timeZone") == "UTC"
    assert spark.conf.get("spark.sql.adaptive.enabled") == "true"


def test_paths_live_under_the_shared_folder(spark):
    root = session.shared_root(spark)
    a, b = session.fresh_path(spark, "x"), session.fresh_path(spark, "x")
    assert a != b
    assert root.replace("file:", "") in a


def test_database_and_package_shipping(spark):
    assert session.database(spark, "tripflow_test_db") == "tripflow_test_db"
    assert spark.catalog.databaseExists("tripflow_test_db")
    session.ship_package(spark)
    assert spark.sparkContext.applicationId in session._SHIPPED
    shipped = len(spark.sparkContext._python_includes)
    session.ship_package(spark)
    assert len(spark.sparkContext._python_includes) == shipped
