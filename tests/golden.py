"""A tiny hand-made screen whose every stage size and contrast value is known.

All names, ids and values are invented for the tests.
"""

from __future__ import annotations

from datetime import datetime

INF = float("inf")
T0 = datetime(2024, 1, 1)

LIGANDS = [
    ("enzyme", "Kinases", "alfa"),
    ("enzyme", "Kinases", "alfa"),
    ("gpcr", "Amines, trace", "alfa"),
    ("enzyme", "Kinases", "beta"),
    (None, None, "gamma"),
    ("enzyme", "Proteases", None),
]

PAGE_TEXT = "\n".join([
    "Preamble (ignored)",
    "Targeted therapy approved for lung cancer",
    "",
    "alfa (Alfex)",
    "alfa (Alfor)",
    "solo",
    "Targeted therapy approved for skin cancer",
    "alfa (Alfex)",
    "other (gamma)",
    "Beta (Betax)",
    "Targeted therapy approved for nothing yet",
    "",
])

# depmap_id, ccle_name, lower_limit, slope, r2, auc, ec50, ic50, name, moa, target, passed, row_name
RESPONSES = [
    ("C1", "A_LUNG", 0.25, 1.0, 0.5, 0.25, 1.0, 1.0, "alfa", "inhibitor", "T1, T2", True, "r1"),
    ("C2", "B_LUNG", 0.5, 2.0, 0.5, 0.5, 2.0, None, "alfa", "inhibitor", "T1, T2", True, "r2"),
    ("C3", "C_LUNG", 0.75, 4.0, 1.0, 1.0, 6.0, 4.0, "alfa", "inhibitor", "T1, T2", True, "r3"),
    ("C1", "A_LUNG", 0.0, 1.0, 0.5, 0.5, 1.0, INF, "beta", "agonist", "T3", True, "r4"),
    ("C2", "B_LUNG", 0.0, 1.0, 0.5, 0.75, 1.0, INF, "beta", "agonist", "T3", True, "r5"),
    ("C1", "A_LUNG", 0.0, 1.0, 0.5, 0.5, 1.0, 1.0, "gamma", "blocker", None, True, "r6"),
    ("C2", "B_LUNG", 0.0, 1.0, 0.5, 1.0, 1.0, 1.0, "gamma", "blocker", None, True, "r7"),
    ("C4", "D_SOFT_TISSUE", 0.0, 1.0, 0.5, 0.5, 1.0, 1.0, "alfa", "inhibitor", "T1, T2", True, "r8"),
    ("C5", "NOTISSUE", 0.0, 1.0, 0.5, 0.5, 1.0, 1.0, "delta", None, None, True, "r9"),
    ("C6", "F_LUNG", 0.0, 1.0, 0.5, 9.0, 1.0, 1.0, "alfa", "inhibitor", "T1, T2", False, "r10"),
    ("C9", "G_LUNG", 0.0, 1.0, 0.5, 9.0, 1.0, 1.0, "alfa", "inhibitor", "T1, T2", True, "r11"),
]

MATRIX = [
    ",G1 (1),G2 (2),G3 (3)",
    "C1,2.0,0.0,1.0",
    "C2,0.0,1.0,",
    "C3,0.0,0.0,0.0",
    "C4,2.0,0.0,2.0",
    "C5,1.0,0.0,0.0",
    "C6,0.0,0.0,0.0",
]

RESPONSES_SCHEMA = (
    "broad_id string, depmap_id string, ccle_name string, screen_id string, upper_limit double, "
    "lower_limit double, slope double, r2 double, auc double, ec50 double, ic50 double, name string, "
    "moa string, target string, disease_area string, indication string, smiles string, phase string, "
    "passed_str_profiling boolean, row_name string, measured_at timestamp, loaded_at timestamp"
)


def frames(spark):
    """The four raw inputs as DataFrames shaped like the real tables."""
    responses = spark.createDataFrame(
        [(f"BRD-{r[8]}", r[0], r[1], "S1", 1.0, *r[2:8], r[8], r[9], r[10], None, None, "CC", "Launched",
          r[11], r[12], T0, T0) for r in RESPONSES], RESPONSES_SCHEMA)
    lines = spark.createDataFrame([("m.csv", T0, i, line) for i, line in enumerate(MATRIX)],
                                  "file_name string, released_at timestamp, line_no bigint, line string")
    ligands = spark.createDataFrame(LIGANDS, "family_type string, family_name string, ligand_name string")
    pages = spark.createDataFrame([(1, T0, "https://example.invalid/list", PAGE_TEXT)],
                                  "page_id bigint, fetched_at timestamp, url string, text string")
    return responses, lines, ligands, pages
