"""Read a store as an external consumer does, using only three fixed entry-point files."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from playledger.operators.products import Product
from playledger.plans.runs import LATEST_REPORT, Report
from playledger.plans.store import EXPORT_MANIFEST
from playledger.sources.exports import read_export
from playledger.sources.files import Folder
from playledger.sources.parquet import empty_dataframe


@dataclass(frozen=True)
class ExternalReader:
    """Reads a store the way a dashboard or downstream job would, with any JSON-capable tool."""

    spark: SparkSession
    root: str
    export_folder: str

    def gold(self, product: Product) -> DataFrame:
        """Read a product from the files listed in `<root>/gold/published.json`."""
        paths = self._pieces(f"{self.root}/gold", product)
        return (
            self.spark.read.parquet(*paths)
            if paths
            else empty_dataframe(self.spark, product.schema)
        )

    def export(self, product: Product) -> DataFrame:
        """Read an export from the files listed in `<export_folder>/published.json`."""
        if paths := self._pieces(self.export_folder, product):
            return read_export(self.spark, paths, product.schema).drop("place")
        return empty_dataframe(self.spark, product.schema)

    def report(self) -> Report | None:
        """Read `<root>/runs/latest.json`, the newest quality report whether it passed or not."""
        return Folder(self.spark, f"{self.root}/runs").read_json(LATEST_REPORT)

    def _pieces(self, folder: str, product: Product) -> list[str]:
        manifest = Folder(self.spark, folder).read_json(EXPORT_MANIFEST) or {}
        return [
            f"{folder}/{path}"
            for path in manifest.get(product.name, {}).get("pieces", [])
        ]
