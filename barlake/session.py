"""Create a Spark session configured for the metastore and the object store."""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.cloudpickle import register_pickle_by_value
from pyspark.sql import SparkSession

from barlake.storage import stores
from barlake.storage.files import get_hadoop_conf

# Pickle the module by value so executors don't need this package installed.
register_pickle_by_value(stores)


@dataclass(frozen=True)
class ConnectionConfig:
    """Metastore, warehouse and object store settings. Unset values use the cluster defaults.

    Credentials are not configured here: S3A resolves them through Hadoop's provider chain.
    """

    metastore_uri: str | None = None
    warehouse_root: str | None = None
    object_store_endpoint: str | None = None
    path_style_access: bool = True

    def settings(self) -> dict[str, str]:
        """Return the Spark configuration for these connections."""
        settings = {}
        if self.metastore_uri:
            settings["spark.sql.catalogImplementation"] = "hive"
            settings["spark.hadoop.hive.metastore.uris"] = self.metastore_uri
        if self.warehouse_root:
            settings["spark.sql.warehouse.dir"] = self.warehouse_root
        if self.object_store_endpoint:
            settings["spark.hadoop.fs.s3a.endpoint"] = self.object_store_endpoint
            settings["spark.hadoop.fs.s3a.path.style.access"] = str(
                self.path_style_access
            ).lower()
        return settings


def get_or_create_session(
    app_name: str, config: ConnectionConfig = ConnectionConfig()
) -> SparkSession:
    """Get or create a Spark session. The master and resource settings come from `spark-submit`."""
    return (
        SparkSession.builder.appName(app_name)
        .config(map=config.settings())
        .getOrCreate()
    )


def get_object_stores(spark: SparkSession) -> stores.ObjectStores:
    """Return the session's S3A endpoint settings so tasks can access the stores from Python."""
    s3a_settings = get_hadoop_conf(spark).getValByRegex(stores.S3A_SETTING_PATTERN)
    return stores.ObjectStores(dict(s3a_settings))


@contextmanager
def overridden(spark: SparkSession, settings: Mapping[str, object]) -> Iterator[None]:
    """Temporarily override Spark SQL settings, restoring the previous values on exit."""
    previous_settings = {key: spark.conf.get(key, None) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, str(value))
        yield
    finally:
        for key, value in previous_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def get_task_slots(spark: SparkSession) -> int:
    """Return the number of tasks a stage needs to fully utilize the cluster."""
    return spark.sparkContext.defaultParallelism


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the shuffle partition count before AQE coalescing, at least one per task slot."""
    return max(
        get_task_slots(spark), int(spark.conf.get("spark.sql.shuffle.partitions"))
    )
