"""File operations missing from the DataFrame API, for any Hadoop-compatible file system."""

from collections.abc import Iterator, Sequence
from contextlib import closing, contextmanager
from uuid import uuid4

from py4j.java_gateway import JavaObject, is_instance_of
from pyspark.sql import SparkSession


class Folder:
    """A directory on a Hadoop file system. Paths passed to its methods are relative to it."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = str(path).rstrip("/")
        self._gateway = spark.sparkContext._gateway
        self._hadoop = spark._jvm.org.apache.hadoop
        self._new_path = self._hadoop.fs.Path
        self._conf = spark._jsparkSession.sessionState().newHadoopConf()
        self._fs = self._at(".").getFileSystem(self._conf)
        if is_instance_of(
            self._gateway, self._fs, "org.apache.hadoop.fs.LocalFileSystem"
        ):
            # Use the raw local file system to avoid writing hidden checksum files next to the outputs.
            self._fs = self._fs.getRawFileSystem()

    def _at(self, name: str) -> JavaObject:
        return self._new_path(f"{self.path}/{name}")

    def names(self, subdir: str = ".") -> list[str]:
        """Return the sorted entry names in this directory or ``subdir``, or an empty list if it does not exist."""
        directory = self._at(subdir)
        if not self._fs.exists(directory):
            return []
        paths = self._hadoop.fs.FileUtil.stat2Paths(self._fs.listStatus(directory))
        return sorted(path.getName() for path in paths)

    def has(self, name: str) -> bool:
        return self._fs.exists(self._at(name))

    def size(self, name: str) -> int:
        """Return the size of a file or subdirectory in bytes."""
        return self._fs.getContentSummary(self._at(name)).getLength()

    def read_text(self, name: str) -> str:
        with closing(self._fs.open(self._at(name))) as stream:
            return bytes(stream.readAllBytes()).decode()

    def write_text(self, name: str, text: str) -> None:
        """Write a small text file. Fails if it already exists."""
        with closing(self._fs.create(self._at(name), False)) as stream:
            stream.write(text.encode())

    def concatenate(self, part_files: Sequence[str], name: str) -> None:
        """Concatenate files into a new file. HDFS relinks their blocks; other file systems stream the bytes."""
        non_empty_parts = [
            path
            for path in map(self._at, part_files)
            if self._fs.getFileStatus(path).getLen() > 0
        ]
        target = self._at(name)
        if self._can_concatenate():
            self._fs.create(target, False).close()
            self._fs.concat(target, self._array(self._new_path, non_empty_parts))
            return
        with closing(self._fs.create(target, False)) as output_stream:
            for part in non_empty_parts:
                with closing(self._fs.open(part)) as input_stream:
                    input_stream.transferTo(output_stream)

    def publish(self, staged_file: str, name: str, *, replace: bool = False) -> None:
        """Atomically rename a staged file to ``name``. Fails if the destination exists, unless ``replace`` is set."""
        rename_options = getattr(self._hadoop.fs, "Options$Rename")
        file_context = self._hadoop.fs.FileContext.getFileContext(
            self._fs.getUri(), self._conf
        )
        option = rename_options.OVERWRITE if replace else rename_options.NONE
        file_context.rename(
            self._at(staged_file), self._at(name), self._array(rename_options, [option])
        )

    def publish_text(self, name: str, text: str) -> None:
        """Atomically write a small text file. Fails if it already exists."""
        with self.drafts() as staging_dir:
            self.write_text(f"{staging_dir}/text", text)
            self.publish(f"{staging_dir}/text", name)

    @contextmanager
    def drafts(self) -> Iterator[str]:
        """Create a hidden staging subdirectory, yield its name, and delete it on exit."""
        name = self._make_unique("_draft")
        try:
            yield name
        finally:
            self._fs.delete(self._at(name), True)

    def temporary(self, prefix: str) -> str:
        """Create a temporary subdirectory and return its path. It is deleted when the application exits."""
        name = self._make_unique(prefix)
        self._fs.deleteOnExit(self._at(name))
        return f"{self.path}/{name}"

    def _make_unique(self, prefix: str) -> str:
        name = f"{prefix}-{uuid4().hex}"
        self._fs.mkdirs(self._at(name))
        return name

    def _can_concatenate(self) -> bool:
        return self._fs.hasPathCapability(self._at("."), "fs.capability.paths.concat")

    def _array(self, java_class: object, items: Sequence[JavaObject]) -> JavaObject:
        array = self._gateway.new_array(java_class, len(items))
        for index, item in enumerate(items):
            array[index] = item
        return array
