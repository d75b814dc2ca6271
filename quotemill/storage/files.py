"""File operations that the DataFrame API lacks, for any file system that Spark supports."""

from uuid import uuid4

from pyspark.sql import SparkSession


class Files:
    """Wrapper around the Hadoop file system that contains ``location``."""

    def __init__(self, spark: SparkSession, location: str):
        self._spark = spark
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._system = self._path(location).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def exists(self, path: str) -> bool:
        return self._system.exists(self._path(path))

    def absolute(self, path: str) -> str:
        return self._system.makeQualified(self._path(path)).toString()

    def names_in(self, folder: str) -> list[str]:
        if not self.exists(folder):
            return []
        statuses = self._system.listStatus(self._path(folder))
        return sorted(statuses[i].getPath().getName() for i in range(len(statuses)))

    def matching(self, pattern: str) -> list[str]:
        statuses = self._system.globStatus(self._path(pattern)) or []
        return [statuses[i].getPath().toString() for i in range(len(statuses))]

    def rename(self, path: str, target: str) -> None:
        if not self._system.rename(self._path(path), self._path(target)):
            raise OSError(f"Could not rename {path} to {target}.")

    def replace_content(self, target: str, source: str) -> None:
        """Atomically overwrite the file ``target`` by renaming the file ``source`` to it."""
        hadoop_fs = self._spark._jvm.org.apache.hadoop.fs
        gateway = self._spark.sparkContext._gateway
        options = gateway.new_array(hadoop_fs.Options.Rename, 1)
        options[0] = hadoop_fs.Options.Rename.OVERWRITE
        context = hadoop_fs.FileContext.getFileContext(
            self._system.getUri(), self._system.getConf()
        )
        self._system.mkdirs(self._path(target).getParent())
        context.rename(self._path(source), self._path(target), options)

    def read_text(self, path: str) -> str:
        stream = self._system.open(self._path(path))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, folder: str, name: str, text: str) -> bool:
        """Create a text file atomically. Return False if it already exists."""
        temp_path = self._path(folder, f".draft-{uuid4().hex}")
        target = self._path(folder, name)
        stream = self._system.create(temp_path, False)
        try:
            stream.write(bytearray(text.encode()))
        finally:
            stream.close()
        return not self._system.exists(target) and self._system.rename(
            temp_path, target
        )


class TemporaryFolder(Files):
    """A uniquely named folder under ``parent``. These are the only paths the library deletes."""

    def __init__(self, spark: SparkSession, parent: str):
        super().__init__(spark, parent)
        self.location = f"{parent}/staged-{uuid4().hex}"
        self._system.mkdirs(self._path(self.location))

    def remove(self) -> None:
        self._system.delete(self._path(self.location), True)

    def remove_at_exit(self) -> None:
        self._system.deleteOnExit(self._path(self.location))
