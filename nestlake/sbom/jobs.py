"""Scheduled batch jobs that load SBOM files from a staging folder into a catalog database."""

from __future__ import annotations

import logging
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from nestlake.sbom import star
from nestlake.sbom.stage import read_stage, validate_stage
from nestlake.sbom.usages import LICENSE, VERSION, flatten_usages
from nestlake.sources.catalog import Catalog

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class StageJob:
    """Batch job for a single staging folder. Missing tables are created under ``target_folder``."""

    spark: SparkSession
    job_name: str
    stage_folder: str
    target_folder: str | None
    database: str

    @cached_property
    def catalog(self) -> Catalog:
        """The catalog for the job's target database."""
        return Catalog.open(self.spark, self.database, self.target_folder)

    def load_libraries(self) -> None:
        """Append new libraries to the library dimension."""
        with self._logged():
            star.load_dimension(self.catalog, star.LIBRARY, self._usages())

    def load_dimensions(self) -> dict[star.Dimension, int]:
        """Append new members to all four dimensions and return each dimension's previous maximum ID."""
        with self._logged():
            return star.load_dimensions(self.catalog, self._usages(LICENSE))

    def load_star(self, run_day: str) -> None:
        """Load the dimensions and overwrite the fact partition for ``run_day`` (``yyyyMMdd``)."""
        with self._logged():
            star.load_star(self.catalog, self._usages(VERSION, LICENSE), run_day)

    def validate(self) -> DataFrame:
        """Validate staged files, quarantine invalid ones and return a per-file report."""
        with self._logged():
            return validate_stage(self.catalog, self.stage_folder)

    def _usages(self, *fields: str) -> DataFrame:
        return flatten_usages(
            read_stage(self.spark, self.stage_folder, fields), fields=fields
        )

    @contextmanager
    def _logged(self) -> Iterator[None]:
        log.info(
            "%s: reading %s into the database %s",
            self.job_name,
            self.stage_folder,
            self.database,
        )
        yield
        log.info("%s: finished", self.job_name)
