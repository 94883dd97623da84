"""Directory listing and small text file I/O on any file system Spark is configured for."""

from pyspark.sql import SparkSession

from tallyloom.scratch import unique_name


class Folder:
    """A directory of write-once text files that are created atomically."""

    def __init__(self, spark: SparkSession, path: str):
        self._as_path = spark._jvm.org.apache.hadoop.fs.Path
        self._folder = self._as_path(path)
        self._files = self._folder.getFileSystem(spark._jsc.hadoopConfiguration())

    def url(self) -> str:
        """Return the directory's fully qualified path, including the scheme."""
        return self._files.makeQualified(self._folder).toString()

    def names(self) -> list[str]:
        """List the names of files and subdirectories, excluding hidden entries."""
        if not self._files.exists(self._folder):
            return []
        names = (
            status.getPath().getName()
            for status in self._files.listStatus(self._folder)
        )
        return sorted(name for name in names if not name.startswith("."))

    def has(self, name: str) -> bool:
        """Return whether the file or subdirectory `name` exists."""
        return self._files.exists(self._as_path(self._folder, name))

    def read(self, name: str) -> str:
        """Return the contents of file `name`."""
        stream = self._files.open(self._as_path(self._folder, name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create(self, name: str, text: str) -> None:
        """Write to a hidden temporary file and rename it to `name`, so readers never see a partial write."""
        temp_path = self._as_path(self._folder, unique_name(".draft"))
        target_path = self._as_path(self._folder, name)
        stream = self._files.create(temp_path, False)
        try:
            stream.write(bytearray(text.encode()))
        finally:
            stream.close()
        if self.has(name) or not self._files.rename(temp_path, target_path):
            raise FileExistsError(
                f"{target_path.toString()} was written by another run in the meantime"
            )
