"""Materialize intermediate results in the shared folder configured by ``spark.checkpoint.dir``.

No data is stored only on an executor, so an executor failure loses only its running tasks.
"""

from pyspark.sql import DataFrame, SparkSession

from tripflow.sources.filesystem import OwnedFolder, default_temporary_folder

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"


def get_shared_folder(spark: SparkSession) -> str:
    """Return the folder shared by all executors, creating one on the default file system if none is configured."""
    sc = spark.sparkContext
    folder = (
        spark.conf.get(SHARED_FOLDER_SETTING, None)
        or sc.getCheckpointDir()
        or _get_application_folder(spark)
    )
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(folder)
    return folder


def _get_application_folder(spark: SparkSession) -> str:
    parent = default_temporary_folder(spark)
    if parent.startswith("file:") and not spark.sparkContext.master.startswith("local"):
        raise RuntimeError(
            f"set {SHARED_FOLDER_SETTING} to a folder that every executor can reach"
        )
    folder = OwnedFolder(spark, parent, "tripflow")
    folder.remove_on_exit()
    return folder.path


def create_scratch_folder(spark: SparkSession, label: str) -> str:
    """Create an empty folder under the shared folder. It is deleted when the application exits."""
    folder = OwnedFolder(spark, get_shared_folder(spark), f"tripflow-{label}")
    folder.remove_on_exit()
    return folder.path


def checkpoint(df: DataFrame) -> DataFrame:
    """Materialize a small DataFrame, such as an aggregate, and truncate its lineage."""
    get_shared_folder(df.sparkSession)
    return df.checkpoint()


def stage(df: DataFrame, label: str) -> DataFrame:
    """Materialize a large DataFrame as Parquet, which is smaller and faster to rescan than a ``checkpoint``."""
    spark = df.sparkSession
    folder = create_scratch_folder(spark, label)
    df.write.mode("append").parquet(folder)
    return spark.read.schema(df.schema).parquet(folder)
