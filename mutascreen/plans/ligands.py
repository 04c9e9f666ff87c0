"""Ligand interaction records rolled up into family labels per ligand."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mutascreen.operators.joins import lookup_join
from mutascreen.operators.labels import distinct_rows, roll_up_labels


def ligand_triples(ligands: DataFrame) -> DataFrame:
    """Distinct ``(family_type, family_name, ligand_name)``; NULL equals NULL."""
    return distinct_rows(ligands, ["family_type", "family_name", "ligand_name"])


def ligand_families(ligands: DataFrame) -> DataFrame:
    """Per ligand name: sorted distinct family types and family names, comma-joined."""
    return roll_up_labels(ligands, "ligand_name", ["family_type", "family_name"])


def compound_families(responses: DataFrame, ligands: DataFrame) -> DataFrame:
    """Per distinct non-NULL compound name: the family labels of the same-named ligand."""
    names = responses.where(F.col("name").isNotNull()).select("name").distinct()
    joined = lookup_join(names, ligand_families(ligands), "name", "ligand_name")
    return joined.select("name", "family_types", "family_names")


LIGAND_FAMILIES_SQL = """
SELECT ligand_name,
       CASE WHEN count(family_type) > 0
            THEN array_to_string(list_sort(list_distinct(list(family_type) FILTER (WHERE family_type IS NOT NULL))), ',')
       END AS family_types,
       CASE WHEN count(family_name) > 0
            THEN array_to_string(list_sort(list_distinct(list(family_name) FILTER (WHERE family_name IS NOT NULL))), ',')
       END AS family_names
FROM ligand_interactions GROUP BY ligand_name"""

LIGAND_TRIPLES_SQL = """
SELECT DISTINCT family_type, family_name, ligand_name FROM ligand_interactions"""

COMPOUND_FAMILIES_SQL = """
WITH fam AS (""" + LIGAND_FAMILIES_SQL + """
), names AS (SELECT DISTINCT name FROM screen_responses WHERE name IS NOT NULL)
SELECT n.name, f.family_types, f.family_names
FROM names n LEFT JOIN fam f ON n.name = f.ligand_name"""
