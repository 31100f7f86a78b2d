"""Publish through a catalog on storage with no atomic directory swap (HDFS and object stores).

Each edition (a published version of a table) is written to its own directory under `_editions` and
is never moved. The catalog table's location is then updated, which is atomic on any storage. As a
result, the table is always available and complete, running queries keep their files, and a rollback
only has to restore the previous location.
"""

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from cartload.files import HadoopFileSystem
from cartload.sinks.publishing import EDITION_FILE, EDITIONS, PublishedFolder

_PREVIOUS_FILE = "_previous"


class CatalogCopy:
    """The external Parquet table `name`, with its editions stored next to `folder`.

    Concurrent publishers are not supported.
    """

    def __init__(self, spark: SparkSession, name: str, folder: str):
        self._spark = spark
        self._name = name
        self._files = HadoopFileSystem(spark, folder)
        self._place = PublishedFolder(spark, self._files.qualified(folder))

    def location(self) -> str | None:
        """Return the current edition's directory, or None if the table does not exist."""
        if not self._spark.catalog.tableExists(self._name):
            return None
        (details,) = self._sql(
            "DESCRIBE TABLE EXTENDED IDENTIFIER(:name) AS JSON"
        ).first()
        return json.loads(details).get("location")

    def edition(self) -> str | None:
        """Return the name of the current edition, if any."""
        return self._note(EDITION_FILE)

    def read(self, schema: str) -> DataFrame:
        """Read the current edition with a DDL schema. The result is empty if there is none."""
        return self._spark.read.schema(schema).parquet(*filter(None, [self.location()]))

    def recover(self) -> None:
        """Do nothing: switching editions is atomic, so there is no partial state to recover."""

    def replace(self, df: DataFrame, edition: str, even_if_empty: bool = False) -> bool:
        """Overwrite the table with `df` and return whether it was published.

        Empty input is skipped unless `even_if_empty` is set. New columns are added to the schema.
        Dropping a column or changing its type would break readers and raises an error, as does
        overwriting a table that was not published by this class.
        """
        previous_location = self.location()
        if self._spark.catalog.tableExists(self._name) and self.edition() is None:
            raise FileExistsError(f"{self._name} exists, but is not a published copy.")
        new_columns = self._new_columns(df) if previous_location else None
        if not even_if_empty and df.isEmpty():
            return False
        folder = self._write(
            df, {EDITION_FILE: edition, _PREVIOUS_FILE: previous_location or ""}
        )
        if not previous_location:
            self._spark.catalog.createTable(
                self._name, folder, "parquet", df.schema.toNullable()
            )
            return True
        if new_columns:
            self._sql(
                f"ALTER TABLE IDENTIFIER(:name) ADD COLUMNS ({new_columns.toDDL()})"
            )
        self._point_at(folder)
        return True

    def take_back(self) -> None:
        """Roll back to the previous edition. Each call goes back one more edition."""
        previous = self._note(_PREVIOUS_FILE)
        if not (
            previous
            and HadoopFileSystem(self._spark, previous).exists(
                f"{previous}/{EDITION_FILE}"
            )
        ):
            raise FileNotFoundError(f"No earlier edition of {self._name} is left.")
        self._point_at(previous)

    def _write(self, df: DataFrame, metadata_files: dict[str, str]) -> str:
        folder = self._place.new_path_in(EDITIONS)
        try:
            df.write.parquet(folder)
            for file_name, text in metadata_files.items():
                self._files.publish_text(f"{folder}/{file_name}", text)
        except BaseException:
            self._files.remove(folder)
            raise
        return folder

    def _new_columns(self, df: DataFrame) -> StructType:
        existing = dict(self._spark.table(self._name).dtypes)
        if incompatible := existing.items() - set(df.dtypes):
            raise ValueError(
                f"Readers of {self._name} rely on the columns {sorted(incompatible)}."
            )
        return StructType(
            [field for field in df.schema.toNullable() if field.name not in existing]
        )

    def _note(self, file_name: str) -> str | None:
        if not (folder := self.location()):
            return None
        fs = HadoopFileSystem(self._spark, folder)
        path = f"{folder}/{file_name}"
        return fs.read_text(path) if fs.exists(path) else None

    def _point_at(self, folder: str) -> None:
        self._sql("ALTER TABLE IDENTIFIER(:name) SET LOCATION :folder", folder=folder)

    def _sql(self, statement: str, **params: str) -> DataFrame:
        return self._spark.sql(statement, args={"name": self._name, **params})


PublishedCopy = PublishedFolder | CatalogCopy


def get_published_copy(
    spark: SparkSession, published_dir: str, table: str, database: str | None = None
) -> PublishedCopy:
    """Return a catalog table if `database` is set, otherwise a directory in `published_dir`."""
    folder = f"{published_dir}/{table}"
    if database:
        return CatalogCopy(spark, f"{database}.{table}", folder)
    return PublishedFolder(spark, folder)
