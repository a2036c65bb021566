"""Basic file operations through the Hadoop FileSystem API, for any file system that Spark writes to."""

import uuid

from pyspark.sql import SparkSession


class Folder:
    """A folder on HDFS, an object store or a mounted disk."""

    def __init__(self, spark: SparkSession, location: str):
        self._new_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._path = self._new_path(location)
        self._files = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def make(self) -> str:
        """Create the folder if it is missing, and return its fully qualified URI."""
        self._files.mkdirs(self._path)
        return self._files.makeQualified(self._path).toString()

    def names(self) -> list[str]:
        """Return the sorted entry names, excluding those that start with a dot or an underscore."""
        names = (
            status.getPath().getName() for status in self._files.listStatus(self._path)
        )
        return sorted(name for name in names if not name.startswith((".", "_")))

    def read_text(self, name: str) -> str:
        """Read a small file as text."""
        stream = self._files.open(self._new_path(self._path, name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def add_text(self, name: str, text: str) -> None:
        """Write a small file atomically, raising ``FileExistsError`` rather than overwriting an existing one."""
        temp_path = self._new_path(self._path, f"_{uuid.uuid4().hex}")
        stream = self._files.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        final_path = self._new_path(self._path, name)
        if self._files.exists(final_path) or not self._files.rename(
            temp_path, final_path
        ):
            raise FileExistsError(final_path.toString())


class TemporaryFolder(Folder):
    """A new, uniquely named folder inside ``parent``. Only temporary folders are ever deleted."""

    def __init__(self, spark: SparkSession, parent: str):
        super().__init__(spark, f"{parent}/martwright-{uuid.uuid4().hex}")
        self.address = self.make()
        self._files.deleteOnExit(self._path)

    def remove(self) -> None:
        """Delete the folder now rather than on application exit."""
        self._files.delete(self._path, True)
        self._files.cancelDeleteOnExit(self._path)
