"""Access to the input tables of one set of books."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerclose.defaults import LANGUAGE
from ledgerclose.sources.folders import Folder
from ledgerclose.sources.formats import FILE_FORMATS, read_options
from ledgerclose.sources.master_data import MasterData
from ledgerclose.sources.schemas import SCHEMAS


class Books:
    """Reader for tables stored as ``<data_dir>/<table>.<format>``, each a file or a folder.

    ``books["journal_lines"]`` reads a table with its declared schema. If ``company`` is set, every
    table with a company column is filtered to that company at scan time.
    """

    def __init__(
        self, spark: SparkSession, data_dir: str, company: str | None = None
    ) -> None:
        self._folder = Folder(spark, data_dir)
        self._company = company

    def __getitem__(self, table: str) -> DataFrame:
        name, file_format = self._find(table)
        return self._restricted(self._folder.read(name, SCHEMAS[table], file_format))

    def checked(self) -> "Books":
        """Validate that the company to filter on, if any, exists and return ``self``."""
        if self._company is not None:
            self.master().check_company(self._company)
        return self

    def master(self, language: str = LANGUAGE) -> MasterData:
        return MasterData(self["companies"], self["accounts"], language)

    def stream(self, table: str, files_per_batch: int | None = None) -> DataFrame:
        """Read a table as a stream that picks up new files as they arrive."""
        name, file_format = self._find(table)
        if self._folder.has_file(name):
            # The file source accepts a folder or a glob but not a single file, so wrap it in a glob.
            name = f"{{{name}}}"
        reader = self._folder.spark.readStream.options(**read_options(file_format))
        if files_per_batch:
            reader = reader.option("maxFilesPerTrigger", files_per_batch)
        df = reader.load(f"{self._folder.path}/{name}", file_format, SCHEMAS[table])
        return self._restricted(df)

    def fingerprint(self, *tables: str) -> list[str]:
        """Return a fingerprint per table that changes when files are added, removed or rewritten."""
        return [self._folder.fingerprint(self._find(table)[0]) for table in tables]

    def _find(self, table: str) -> tuple[str, str]:
        for file_format in FILE_FORMATS:
            if self._folder.has(f"{table}.{file_format}"):
                return f"{table}.{file_format}", file_format
        raise FileNotFoundError(f"{self._folder.path} holds no table {table}")

    def _restricted(self, df: DataFrame) -> DataFrame:
        if self._company is None or "company" not in df.columns:
            return df
        return df.filter(F.col("company") == self._company)
