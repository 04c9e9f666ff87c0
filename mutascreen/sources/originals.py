"""From the four original files to the inputs of all jobs."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from mutascreen.columns import LIGANDS_REQUIRED, RESPONSES_OPTIONAL, RESPONSES_REQUIRED
from mutascreen.sources.pages import read_pages
from mutascreen.sources.tables import read_csv_table, read_matrix_files

#: Times of a curve, which files without deliveries lack.
DELIVERY_TIMES = ("measured_at", "loaded_at")


class Inputs(NamedTuple):
    """The inputs in the order that ``plans.build.build`` takes them."""

    responses: DataFrame
    lines: DataFrame
    ligands: DataFrame
    pages: DataFrame


def read_originals(spark: SparkSession, responses: str, matrix: str, ligands: str, approvals: str) -> Inputs:
    """Read the response and ligand CSV files, the mutation matrix and the list of approved therapies.

    Each argument is a file, a folder or a pattern. Curves without delivery times get the
    time at which their file was last modified, so a later file replaces an earlier one.
    """
    required = {c: kind for c, kind in RESPONSES_REQUIRED.items() if c not in DELIVERY_TIMES}
    curves = read_csv_table(spark, responses, required, file_time=DELIVERY_TIMES).withColumnsRenamed({"disease.area": "disease_area"})
    casts = {c: curves[c].cast(kind) for c, kind in {**RESPONSES_REQUIRED, **RESPONSES_OPTIONAL}.items() if c in curves.columns}
    return Inputs(curves.withColumns(casts), read_matrix_files(spark, matrix), read_csv_table(spark, ligands, LIGANDS_REQUIRED), read_pages(spark, approvals))
