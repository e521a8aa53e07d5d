"""Directory utilities for any file system accessible to the Spark session.

Uses the Hadoop FileSystem API because Spark's file sources skip empty files and names that start
with '_' or '.'.
"""

from datetime import date

from pyspark.sql import SparkSession


def create_folder_if_missing(spark: SparkSession, folder: str) -> bool:
    """Create the folder if it does not exist, and return whether it was created."""
    file_system, path = _get_filesystem_and_path(spark, folder)
    return not file_system.exists(path) and file_system.mkdirs(path)


def has_entry_for_date(spark: SparkSession, folder: str, target_date: date) -> bool:
    """Return whether the folder exists and a direct child's name contains the yyyy-MM-dd date."""
    file_system, path = _get_filesystem_and_path(spark, folder)
    if not file_system.exists(path):
        return False
    entries = file_system.listStatusIterator(path)
    while entries.hasNext():
        if target_date.isoformat() in entries.next().getPath().getName():
            return True
    return False


def remove_scratch_folder(spark: SparkSession, folder: str) -> None:
    """Recursively delete a scratch folder. Only pass paths this process generated and created."""
    file_system, path = _get_filesystem_and_path(spark, folder)
    file_system.delete(path, True)


def change_suffix(
    spark: SparkSession, folder: str, old_suffix: str, new_suffix: str
) -> None:
    """Rename newly written Spark part files so their extension matches their actual format."""
    file_system, path = _get_filesystem_and_path(spark, folder)
    for status in file_system.listStatus(
        path, _hadoop_fs_package(spark).GlobFilter(f"part-*{old_suffix}")
    ):
        old_path = status.getPath()
        new_path = _hadoop_fs_package(spark).Path(
            path, old_path.getName().removesuffix(old_suffix) + new_suffix
        )
        if not file_system.rename(old_path, new_path):
            raise OSError(f"Could not rename {old_path.toString()}")


def _get_filesystem_and_path(spark: SparkSession, location: str):
    path = _hadoop_fs_package(spark).Path(location)
    return path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()), path


def _hadoop_fs_package(spark: SparkSession):
    return spark._jvm.org.apache.hadoop.fs
