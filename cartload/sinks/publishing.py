"""Publish copies of tables as plain directories, for tools that cannot read the commit log.

A new copy is staged in `_drafts` next to the target directory, and the copy it replaces is archived
in `_replaced` so that a bad edition can be rolled back. During the swap, the copies pass through
fixed paths in `_swapping`, so a swap interrupted at any step can be completed or rolled back.

On file systems that can exchange two directories atomically, such as native Linux ones, the
published path always holds a copy. Elsewhere, the path is missing between two renames; publishing
through a `catalog` avoids this gap.
"""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from cartload.files import HadoopFileSystem
from cartload.session import new_folder_path

# Sibling directories of the published ones. `EDITIONS` holds the copies used by catalog tables.
EDITION_FOLDERS = "_drafts", "_swapping", "_replaced", "_editions"
_DRAFTS, _SWAPPING, _REPLACED, EDITIONS = EDITION_FOLDERS

# Readers ignore files whose names start with an underscore.
EDITION_FILE = "_edition"


def publish(
    df: DataFrame,
    folder: str,
    replace: bool = False,
    data_format: str = "parquet",
    options: Mapping[str, str] | None = None,
    edition: str | None = None,
    even_if_empty: bool = False,
) -> bool:
    """Write `df` as the entire contents of `folder` and return whether it was published.

    Empty input is skipped unless `even_if_empty` is set, and overwriting an existing copy requires
    `replace`. After a failure, the directory holds either the complete previous copy or the
    complete new one. `edition` is an optional version name for this copy.
    """
    spark = df.sparkSession
    fs = HadoopFileSystem(df.sparkSession, folder)
    target = PublishedFolder(spark, folder)
    target.recover()
    if fs.exists(folder) and not replace:
        raise FileExistsError(
            f"{folder} is published already, and may not be replaced."
        )
    if not even_if_empty and df.isEmpty():
        return False
    staging_path = target.new_path_in(_DRAFTS)
    try:
        df.write.format(data_format).options(**(options or {})).save(staging_path)
        if edition:
            fs.publish_text(f"{staging_path}/{EDITION_FILE}", edition)
        target.swap_in(staging_path)
    finally:
        fs.remove(staging_path)
    return True


class PublishedFolder:
    """The directory holding a table's published copy. Concurrent publishers are not supported."""

    def __init__(self, spark: SparkSession, folder: str):
        self._spark = spark
        self._files = HadoopFileSystem(spark, folder)
        self._folder = folder.rstrip("/")
        parent, slash, self._name = self._folder.rpartition("/")
        self._beside = parent + slash
        self._incoming = f"{self._beside}{_SWAPPING}/{self._name}-incoming"
        self._outgoing = f"{self._beside}{_SWAPPING}/{self._name}-outgoing"

    def edition(self) -> str | None:
        """Return the name of the current edition, if any."""
        path = f"{self._folder}/{EDITION_FILE}"
        return self._files.read_text(path) if self._files.exists(path) else None

    def read(self, schema: str) -> DataFrame:
        """Read the copy as plain Parquet with a DDL schema. The result is empty without a copy."""
        paths = [self._folder] if self._files.exists(self._folder) else []
        return self._spark.read.schema(schema).parquet(*paths)

    def replace(self, df: DataFrame, edition: str, even_if_empty: bool = False) -> bool:
        """Publish `df` to this directory as Parquet, replacing any existing copy."""
        return publish(
            df, self._folder, True, edition=edition, even_if_empty=even_if_empty
        )

    def extend(self, new_rows_df: DataFrame, edition: str) -> bool:
        """Publish a new edition of a Parquet copy with `new_rows_df` appended, writing only those.

        The new copy links to the previous copy's files, and each stays complete without the other.
        Returns False and changes nothing if files cannot be linked or the schemas differ.
        """
        staging_path = self.new_path_in(_DRAFTS)
        try:
            if not self._files.link_data(self._folder, staging_path):
                return False
            if self._spark.read.parquet(self._folder).dtypes != new_rows_df.dtypes:
                return False
            new_rows_df.write.mode("append").parquet(staging_path)
            self._files.publish_text(f"{staging_path}/{EDITION_FILE}", edition)
            self.swap_in(staging_path)
        finally:
            self._files.remove(staging_path)
        return True

    def swap_in(self, staging_path: str) -> None:
        """Replace the current copy with a fully written staging directory."""
        fs = self._files
        if not fs.exists(self._folder):
            fs.move(staging_path, self._folder)
            return
        fs.make_folder(self._beside + _SWAPPING)
        try:
            fs.move(staging_path, self._incoming)
            if not fs.exchange(self._incoming, self._folder):
                fs.move(self._folder, self._outgoing)
                fs.move(self._incoming, self._folder)
        finally:
            self.recover()

    def recover(self) -> None:
        """Clean up a swap: restore the previous copy if the path is missing; archive leftovers."""
        fs = self._files
        if fs.exists(self._outgoing) and not fs.exists(self._folder):
            fs.move(self._outgoing, self._folder)
        for leftover in filter(fs.exists, (self._outgoing, self._incoming)):
            fs.make_folder(self._beside + _REPLACED)
            fs.move(leftover, self.new_path_in(_REPLACED))

    def new_path_in(self, sibling_dir: str) -> str:
        return new_folder_path(self._spark, self._name, self._beside + sibling_dir)
