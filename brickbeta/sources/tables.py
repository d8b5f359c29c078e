"""Readers for the typed input tables in a data folder."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from brickbeta import schemas
from brickbeta.sources.housing import get_monthly_index


@dataclass(frozen=True)
class Tables:
    """A folder with one ``<name>.parquet`` file or directory per table. Explicit schemas avoid a footer scan."""

    spark: SparkSession
    folder: str

    def _read(self, name: str, schema: str) -> DataFrame:
        return self.spark.read.schema(schema).parquet(f"{self.folder}/{name}.parquet")

    @property
    def prices(self) -> DataFrame:
        """Quotes for all assets. There is no primary key, and every column is nullable."""
        return self._read("stock_prices", schemas.PRICES_SCHEMA)

    @property
    def updates(self) -> DataFrame:
        """Quote inserts, updates and deletes. May contain duplicate messages."""
        return self._read("price_updates", schemas.PRICE_UPDATES_SCHEMA)

    @property
    def listings(self) -> DataFrame:
        """Asset class, sector and industry, one row per listed ticker."""
        return self._read("asset_listings", schemas.LISTINGS_SCHEMA)

    @property
    def housing(self) -> DataFrame:
        """The national house-price index, one row per date."""
        return self._read("housing_data", schemas.HOUSING_SCHEMA)

    @property
    def index(self) -> DataFrame:
        """The national house-price index as one ``index_value`` per ``month``."""
        return get_monthly_index(self.housing)

    @property
    def releases(self) -> DataFrame:
        """All published values of the national and regional indices, including revisions."""
        return self._read("index_releases", schemas.RELEASES_SCHEMA)

    @property
    def price_file_lines(self) -> DataFrame:
        """The archived lines of the per-asset price files."""
        return self._read("price_file_lines", schemas.FILE_LINES_SCHEMA)

    @property
    def combined_csv_lines(self) -> DataFrame:
        """The archived lines of the combined exports."""
        return self._read("combined_csv_lines", schemas.FILE_LINES_SCHEMA)

    @property
    def housing_file_lines(self) -> DataFrame:
        """The archived lines of the house-price index files."""
        return self._read("housing_file_lines", schemas.FILE_LINES_SCHEMA)

    @property
    def feed_lines(self) -> DataFrame:
        """A single text feed containing both price lines and index lines."""
        return self._read("mixed_feed_lines", schemas.FEED_LINES_SCHEMA)
