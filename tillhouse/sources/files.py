"""File system operations that DataFrame readers and writers do not provide."""

import uuid

from pyspark.sql import SparkSession

# File source options. By default Spark skips subfolders, and a streaming read also skips any file
# that arrives with a modification time more than a week old.
ALL_FILES_OPTIONS = {"recursiveFileLookup": "true", "maxFileAge": "36500d"}

# File systems with atomic folder renames. Object stores copy a folder file by file.
_HIERARCHICAL_SCHEMES = {"file", "hdfs", "viewfs", "abfs", "abfss"}


def is_hidden(name: str) -> bool:
    """Return whether Spark's readers ignore a file or folder with this name."""
    return name.startswith(("_", "."))


class Folder:
    """A folder on any Hadoop-compatible file system. Entry names are relative to it."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = path.rstrip("/")
        self._spark = spark
        self._hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        hadoop_conf = spark._jsparkSession.sessionState().newHadoopConf()
        self._files = self._hadoop_path(path).getFileSystem(hadoop_conf)
        self.renames_atomically = (
            self._files.getUri().getScheme() in _HIERARCHICAL_SCHEMES
        )

    def __truediv__(self, name: str) -> str:
        return f"{self.path}/{name}"

    def _at(self, name: str):
        return self._hadoop_path(self / name)

    def exists(self, name: str = "") -> bool:
        """Return whether the folder, or the named entry in it, exists."""
        return self._files.exists(self._at(name))

    def names(self, subfolder: str = "", hidden: bool = False) -> list[str]:
        """List entry names, optionally including hidden ones. A missing folder counts as empty."""
        if not self.exists(subfolder):
            return []
        names = (
            entry.getPath().getName()
            for entry in self._files.listStatus(self._at(subfolder))
        )
        return sorted(name for name in names if hidden or not is_hidden(name))

    def has_files(self, subfolder: str = "") -> bool:
        """Check recursively for any file that Spark does not treat as hidden."""
        if not self.exists(subfolder):
            return False
        for entry in self._files.listStatus(self._at(subfolder)):
            name = entry.getPath().getName()
            if not is_hidden(name) and (
                entry.isFile() or self.has_files(f"{subfolder}/{name}")
            ):
                return True
        return False

    def read_text(self, name: str) -> str:
        """Read a small UTF-8 file."""
        stream = self._files.open(self._at(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, name: str, text: str) -> None:
        """Write a small UTF-8 file, which must not exist yet."""
        stream = self._files.create(self._at(name), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def publish_text(self, name: str, text: str) -> None:
        """Write a small file atomically."""
        temp_name = f"_text-{uuid.uuid4().hex}"
        self.write_text(temp_name, text)
        self.publish(temp_name, name)

    def publish(self, source: str, name: str) -> None:
        """Commit ``source`` by renaming it to ``name``, failing if the target already exists."""
        renamed = not self.exists(name) and self._files.rename(
            self._at(source), self._at(name)
        )
        # If the target was created after the check, Hadoop moves the source inside it.
        if not renamed or self.exists(f"{name}/{source.rpartition('/')[2]}"):
            raise FileExistsError(
                f"could not publish {self / name}; is another job writing?"
            )

    def set_aside(self, name: str = "") -> None:
        """Move an entry, or the whole folder, into the sibling folder ``_<folder>.superseded``.

        Nothing is deleted. Cleanup is left to the owner of the files.
        """
        parent, folder_name = self.split()
        superseded_dir = f"_{folder_name}.superseded"
        parent._files.mkdirs(parent._at(superseded_dir))
        parent.publish(
            f"{folder_name}/{name}".rstrip("/"), f"{superseded_dir}/{uuid.uuid4().hex}"
        )

    def split(self) -> tuple["Folder", str]:
        """Return the parent folder and this folder's name."""
        path = self._files.makeQualified(self._at(""))
        return Folder(self._spark, path.getParent().toString()), path.getName()


class TempFolder(Folder):
    """A uniquely named temporary folder that is deleted when the application exits."""

    def __init__(self, spark: SparkSession, parent: str):
        super().__init__(spark, f"{parent.rstrip('/')}/tillhouse-{uuid.uuid4().hex}")
        self.make("")
        self._files.deleteOnExit(self._at(""))

    def make(self, name: str) -> str:
        """Create a subfolder and return its path."""
        self._files.mkdirs(self._at(name))
        return self / name

    def remove(self, name: str) -> None:
        """Delete a subfolder recursively."""
        self._files.delete(self._at(name), True)
