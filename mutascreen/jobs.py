"""One job per result, each taking ``(spark, tables_dir)``.

``tables_dir`` holds the four raw inputs as Parquet tables:
``screen_responses``, ``matrix_lines``, ``ligand_interactions`` and
``approval_pages``. Every job checks the columns it needs before work
starts and returns a lazy DataFrame; nothing is collected.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from mutascreen import columns as C
from mutascreen.plans import approvals as AP
from mutascreen.plans import associations as AS
from mutascreen.plans import contrast as CO
from mutascreen.plans import ligands as LI
from mutascreen.plans import mutations as MU
from mutascreen.plans import prediction as PR
from mutascreen.plans import responses as RE
from mutascreen.plans import similarity as SI
from mutascreen.sources.pages import normalized_pages as _normalized_pages
from mutascreen.sources.tables import read_table


def load_responses(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, C.RESPONSES, C.RESPONSES_REQUIRED, C.RESPONSES_OPTIONAL)


def load_matrix_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, C.MATRIX_LINES, C.MATRIX_LINES_REQUIRED)


def load_ligands(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, C.LIGANDS, C.LIGANDS_REQUIRED)


def load_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, C.PAGES, C.PAGES_REQUIRED)


# Approval pages.
def normalized_pages(spark, tables_dir):
    """Pages read whole with line ends normalised to LF."""
    return _normalized_pages(load_pages(spark, tables_dir))


def sectioned_list(spark, tables_dir):
    """Heading and item rows per page section."""
    return AP.sectioned_list(load_pages(spark, tables_dir))


def approvals(spark, tables_dir):
    """Disease, generic name and brand per listed item."""
    return AP.approvals(load_pages(spark, tables_dir))


def name_alias_split(spark, tables_dir):
    """Generic name and brand of every distinct item line."""
    return AP.name_alias_split(load_pages(spark, tables_dir))


def approved_names(spark, tables_dir):
    """Distinct approved (generic, brand) pairs."""
    return AP.approved_names(load_pages(spark, tables_dir))


def disease_approvals(spark, tables_dir):
    """Per disease and generic: brands and listing snapshots."""
    return AP.disease_approvals(load_pages(spark, tables_dir))


def approval_list_changes(spark, tables_dir):
    """Rows each snapshot adds or removes relative to the one before."""
    return AP.approval_list_changes(load_pages(spark, tables_dir))


def compound_approval(spark, tables_dir):
    """Approval flag and matching pairs per screened compound name."""
    return AP.compound_approval(load_responses(spark, tables_dir), load_pages(spark, tables_dir))


# Ligands.
def ligand_triples(spark, tables_dir):
    """Distinct family type, family name and ligand name triples."""
    return LI.ligand_triples(load_ligands(spark, tables_dir))


def ligand_families(spark, tables_dir):
    """Sorted family labels per ligand name."""
    return LI.ligand_families(load_ligands(spark, tables_dir))


def compound_families(spark, tables_dir):
    """Family labels per screened compound name."""
    return LI.compound_families(load_responses(spark, tables_dir), load_ligands(spark, tables_dir))


# Responses.
def responses_raw(spark, tables_dir):
    """All response rows with ``targets`` and ``tissue``."""
    return RE.responses_raw(load_responses(spark, tables_dir))


def quality_filter(spark, tables_dir):
    """Response rows that passed identity profiling."""
    return RE.quality_filter(load_responses(spark, tables_dir))


def tissue_suffix(spark, tables_dir):
    """Tissue of each distinct cell-line name."""
    return RE.tissue_suffix(load_responses(spark, tables_dir))


def enriched_responses(spark, tables_dir):
    """Passing responses with tissue, family labels and approval flag."""
    return RE.enrich_responses(load_responses(spark, tables_dir), load_ligands(spark, tables_dir),
                               load_pages(spark, tables_dir))


def compound_screen_stats(spark, tables_dir):
    """Response statistics per screen and compound."""
    return RE.compound_screen_stats(load_responses(spark, tables_dir))


def response_quality_report(spark, tables_dir):
    """Per-screen counts of passing, failing, unnamed, repeated and non-finite rows."""
    return RE.response_quality_report(load_responses(spark, tables_dir))


def response_versions_merge(spark, tables_dir):
    """Current version of each curve."""
    return RE.response_versions_merge(load_responses(spark, tables_dir))


def responses_without_mutations(spark, tables_dir):
    """Cell lines with passing responses but no matrix line."""
    lines = MU.data_lines(load_matrix_lines(spark, tables_dir))
    return RE.responses_without_mutations(load_responses(spark, tables_dir), lines)


# Mutation matrix.
def matrix_header(spark, tables_dir):
    """Gene columns of each matrix file."""
    return MU.matrix_header(load_matrix_lines(spark, tables_dir))


def gene_prefix(spark, tables_dir):
    """Gene symbol of every distinct header field."""
    return MU.gene_prefix(load_matrix_lines(spark, tables_dir))


def mutation_cells(spark, tables_dir):
    """Every matrix file unpivoted into cells."""
    return MU.mutation_cells(load_matrix_lines(spark, tables_dir))


def current_mutation_cells(spark, tables_dir):
    """The current matrix: each cell line from its latest release."""
    return MU.current_mutation_cells(load_matrix_lines(spark, tables_dir))


def selected_genes(spark, tables_dir):
    """Genes with level 2 somewhere in the current matrix."""
    return MU.genes_at_level(current_mutation_cells(spark, tables_dir), 2.0)


def genes_at_level_1(spark, tables_dir):
    """Genes with level 1 somewhere in the current matrix."""
    return MU.genes_at_level(current_mutation_cells(spark, tables_dir), 1.0)


def selected_mutations(spark, tables_dir):
    """All current cells of the selected genes."""
    return MU.selected_mutations(current_mutation_cells(spark, tables_dir), 2.0)


def gene_mutation_frequency(spark, tables_dir):
    """Cell lines and cells per gene and level."""
    return MU.gene_mutation_frequency(current_mutation_cells(spark, tables_dir))


def duplicate_gene_headers(spark, tables_dir):
    """Genes that several header fields of a file map to."""
    return MU.duplicate_gene_headers(load_matrix_lines(spark, tables_dir))


def matrix_release_changes(spark, tables_dir):
    """Cells whose level changed between a cell line's last two releases."""
    return MU.matrix_release_changes(load_matrix_lines(spark, tables_dir))


def matrix_validation(spark, tables_dir):
    """Per-file line, short-line, repeat and missing-cell counts."""
    return MU.matrix_validation(load_matrix_lines(spark, tables_dir))


# Responses joined with mutations.
def _enriched_and_selected(spark, tables_dir):
    return enriched_responses(spark, tables_dir), selected_mutations(spark, tables_dir)


def observations(spark, tables_dir):
    """Every passing enriched response paired with the selected cells of its cell line."""
    return CO.observations(*_enriched_and_selected(spark, tables_dir))


def observation_counts(spark, tables_dir):
    """Response-mutation join size per gene and level."""
    return CO.observation_counts(*_enriched_and_selected(spark, tables_dir))


def level_stats(spark, tables_dir):
    """Statistics per level and the eight keys."""
    return CO.level_stats(*_enriched_and_selected(spark, tables_dir))


def level_stats_four_keys(spark, tables_dir):
    """Statistics per level, screen, gene, tissue and mechanism."""
    return CO.level_stats(*_enriched_and_selected(spark, tables_dir), keys=C.FOUR_KEYS)


def _level_slice(spark, tables_dir, level):
    """The statistics rows at one level, made from the cells at this level only."""
    enriched, selected = _enriched_and_selected(spark, tables_dir)
    return CO.level_slices(CO.level_stats(enriched, selected.where(selected[C.LEVEL] == level)))[level]


def level_stats_0(spark, tables_dir):
    """The level-0 statistics rows."""
    return _level_slice(spark, tables_dir, 0.0)


def level_stats_1(spark, tables_dir):
    """The level-1 statistics rows."""
    return _level_slice(spark, tables_dir, 1.0)


def level_stats_2(spark, tables_dir):
    """The level-2 statistics rows."""
    return _level_slice(spark, tables_dir, 2.0)


def mutation_contrast(spark, tables_dir):
    """Level-2 minus level-0 statistics per eight-key tuple."""
    return CO.mutation_contrast(*_enriched_and_selected(spark, tables_dir))


def mutation_contrast_four_keys(spark, tables_dir):
    """Level-2 minus level-0 statistics per screen, gene, tissue and mechanism."""
    return CO.mutation_contrast(*_enriched_and_selected(spark, tables_dir), keys=C.FOUR_KEYS)


def contrast_effect_sizes(spark, tables_dir):
    """Cohen's d and Hedges' g of level 2 against level 0 per contrast group and measure.

    Each response counts once, however many approved products its compound has.
    """
    inputs = load_responses(spark, tables_dir), load_ligands(spark, tables_dir), load_pages(spark, tables_dir)
    return CO.contrast_effect_sizes(RE.enrich_responses(*inputs, fan_out=False), selected_mutations(spark, tables_dir))


def gene_effect_ranking(spark, tables_dir):
    """The ten genes per screen, mechanism and measure whose damage shifts response most."""
    return CO.gene_effect_ranking(contrast_effect_sizes(spark, tables_dir))


def compound_gene_associations(spark, tables_dir):
    """Genes whose damage changes a compound's effect, with corrected significance."""
    return AS.compound_gene_associations(load_responses(spark, tables_dir), current_mutation_cells(spark, tables_dir))


def repurposing_candidates(spark, tables_dir):
    """Approved compounds that act more strongly where a gene is damaged."""
    return AS.repurposing_candidates(compound_gene_associations(spark, tables_dir), load_pages(spark, tables_dir))


def response_prediction(spark, tables_dir):
    """Each response as predicted from other cell lines."""
    return PR.response_prediction(load_responses(spark, tables_dir), current_mutation_cells(spark, tables_dir))


def compound_similarity(spark, tables_dir):
    """Compounds that hit the same cell lines alike."""
    return SI.compound_similarity(load_responses(spark, tables_dir))


def co_mutated_genes(spark, tables_dir):
    """How often each two selected genes are damaged together."""
    return SI.co_mutated_genes(current_mutation_cells(spark, tables_dir))


def compound_identities(spark, tables_dir):
    """The sample ids and name spellings that mean the same compound."""
    return SI.compound_identities(load_responses(spark, tables_dir))


def unpaired_contrast_groups(spark, tables_dir):
    """Level-2 and level-0 groups the contrast drops, and why."""
    return CO.unpaired_contrast_groups(*_enriched_and_selected(spark, tables_dir))


# Reference SQL (DuckDB over the raw tables registered as views) for the
# jobs composed across modules.
_ALL_CTES = "WITH" + AP.APPROVAL_SECTIONS_CTE + "," + RE.ENRICHED_RESPONSES_CTE + "," + MU.MATRIX_CELLS_CTE
ENRICHED_RESPONSES_SQL = _ALL_CTES + "\nSELECT * FROM enriched"
RESPONSES_WITHOUT_MUTATIONS_SQL = """
SELECT depmap_id, count(*) AS n_rows FROM screen_responses r
WHERE passed_str_profiling AND NOT EXISTS (
  SELECT 1 FROM matrix_lines m
  WHERE m.line_no > 0 AND regexp_extract(m.line, '^("(?:[^"]|"")*"|[^,]*)', 1) = r.depmap_id)
GROUP BY depmap_id"""
_OBSERVED = _ALL_CTES + "," + CO.OBSERVATIONS_CTE
OBSERVATIONS_SQL = _OBSERVED + "\n" + CO.OBSERVATIONS_SELECT
OBSERVATION_COUNTS_SQL = _OBSERVED + "\n" + CO.OBSERVATION_COUNTS_SELECT
LEVEL_STATS_SQL = _OBSERVED + "\n" + CO.LEVEL_STATS_SELECT
LEVEL_STATS_FOUR_KEYS_SQL = _OBSERVED + "\n" + CO.LEVEL_STATS_FOUR_KEYS_SELECT
LEVEL_STATS_0_SQL = _OBSERVED + CO.LEVEL_STATS_CTE + "\nSELECT * FROM level_stat_rows WHERE value = 0"
LEVEL_STATS_1_SQL = _OBSERVED + CO.LEVEL_STATS_CTE + "\nSELECT * FROM level_stat_rows WHERE value = 1"
LEVEL_STATS_2_SQL = _OBSERVED + CO.LEVEL_STATS_CTE + "\nSELECT * FROM level_stat_rows WHERE value = 2"
MUTATION_CONTRAST_SQL = _OBSERVED + CO.LEVEL_STATS_CTE + "\n" + CO.MUTATION_CONTRAST_SELECT
MUTATION_CONTRAST_FOUR_KEYS_SQL = _OBSERVED + CO.LEVEL_STATS_FOUR_KEYS_CTE + "\n" + CO.MUTATION_CONTRAST_FOUR_KEYS_SELECT
UNPAIRED_CONTRAST_GROUPS_SQL = _OBSERVED + CO.LEVEL_STATS_CTE + "\n" + CO.UNPAIRED_CONTRAST_GROUPS_SELECT
_APPROVED_ONCE = """LEFT JOIN (
    SELECT generic, generic AS brand FROM approved_pairs UNION SELECT brand, brand FROM approved_pairs
  ) p"""
_CELLS_ONCE = "JOIN (SELECT DISTINCT depmap_id, gene, value, NULL AS variable FROM selected_cells) s"
_OBSERVED_ONCE = _OBSERVED.replace("LEFT JOIN approved_pairs p", _APPROVED_ONCE).replace("JOIN selected_cells s", _CELLS_ONCE)
CONTRAST_EFFECT_SIZES_SQL = _OBSERVED_ONCE + CO.CONTRAST_EFFECT_SIZES_CTE + "\n" + CO.CONTRAST_EFFECT_SIZES_SELECT
CO_MUTATED_GENES_SQL = "WITH" + MU.MATRIX_CELLS_CTE + SI.CO_MUTATED_GENES_SELECT
GENE_EFFECT_RANKING_SQL = f"WITH effect_rows AS MATERIALIZED (\n{CONTRAST_EFFECT_SIZES_SQL}\n)" + CO.GENE_EFFECT_RANKING_SELECT


# Saved stages and layouts. Without ``out`` they go to a new folder under
# the cluster's shared checkpoint folder (``spark.checkpoint.dir``).
def build_all(spark, tables_dir, out: str | None = None, overwrite: bool = False,
              with_observations: bool = False):
    """Write every stage table from the four raw tables; ``(stage, n_rows)`` per stage."""
    from mutascreen.plans.build import build
    from mutascreen.session import fresh_folder

    inputs = (load_responses(spark, tables_dir), load_matrix_lines(spark, tables_dir),
              load_ligands(spark, tables_dir), load_pages(spark, tables_dir))
    return build(spark, *inputs, out or fresh_folder(spark, "build"), overwrite=overwrite,
                 with_observations=with_observations)


def build_all_selections(spark, tables_dir, out: str | None = None, overwrite: bool = False):
    """Write the tables of selection levels 1 and 2 for both key lists; their row counts."""
    from mutascreen.plans.build import build_selections
    from mutascreen.session import fresh_folder

    inputs = (load_responses(spark, tables_dir), load_matrix_lines(spark, tables_dir),
              load_ligands(spark, tables_dir), load_pages(spark, tables_dir))
    return build_selections(spark, *inputs, out or fresh_folder(spark, "selections"), overwrite=overwrite)


def responses_layout(spark, tables_dir, out: str | None = None, n_files: int | None = None):
    """Enriched responses saved for key filters, read back from storage.

    Adaptive execution decides how many files there are, unless ``n_files`` does.
    """
    from mutascreen.plans.build import layout_responses, read_responses
    from mutascreen.session import fresh_folder
    from mutascreen.sources.stages import write_stage

    root = out or fresh_folder(spark, "layout")
    enriched = enriched_responses(spark, tables_dir)
    path = write_stage(spark, enriched, root, "responses", layout=partial(layout_responses, n_files=n_files))
    return read_responses(spark, path, enriched.columns)


def level_stats_layout(spark, tables_dir, out: str | None = None):
    """Level statistics saved partitioned by level, read back from storage."""
    from mutascreen.plans.build import read_level_stats, stored_level_stats
    from mutascreen.session import fresh_folder
    from mutascreen.sources.stages import write_stage

    root = out or fresh_folder(spark, "layout")
    path = write_stage(spark, out=root, stage="level_stats", **stored_level_stats(*_enriched_and_selected(spark, tables_dir)))
    return read_level_stats(spark, path)


# Streaming jobs. The raw table is read as a stream of arriving files; each
# job runs until everything available has arrived and returns the kept table.
def _stream_of(spark, tables_dir, name, required):
    from mutascreen.sources.tables import table_path

    schema = read_table(spark, tables_dir, name, required).schema
    # A stream reads folders or patterns; this pattern fits only the table itself, be it a file or a folder.
    return spark.readStream.schema(schema).parquet(table_path(tables_dir, name)[:-1] + "[t]")


def _run(query):
    query.awaitTermination()
    if query.exception():
        raise query.exception()


def streaming_enriched_responses(spark, tables_dir, out: str | None = None):
    """Enrich responses as they arrive and append them to the enriched table."""
    from mutascreen.session import fresh_folder
    from mutascreen.streaming import jobs as S

    root = out or fresh_folder(spark, "stream-enriched")
    stream = _stream_of(spark, tables_dir, C.RESPONSES, C.RESPONSES_REQUIRED)
    _run(S.start_enriched_responses(stream, load_ligands(spark, tables_dir), load_pages(spark, tables_dir),
                                    f"{root}/table", f"{root}/checkpoint"))
    return S.read_appended(spark, f"{root}/table")


def streaming_response_merge(spark, tables_dir, out: str | None = None):
    """Upsert arriving responses into the current-version table."""
    from mutascreen.session import fresh_folder
    from mutascreen.streaming import jobs as S
    from mutascreen.streaming.batches import BatchTable

    root = out or fresh_folder(spark, "stream-merge")
    stream = _stream_of(spark, tables_dir, C.RESPONSES, C.RESPONSES_REQUIRED)
    table = BatchTable(spark, f"{root}/table", load_responses(spark, tables_dir).schema)
    _run(S.start_response_merge(stream, table, f"{root}/checkpoint"))
    return S.current_responses(table.read())


def streaming_level_stats(spark, tables_dir, out: str | None = None):
    """Keep the per-level statistics current as responses arrive."""
    from mutascreen.session import fresh_folder
    from mutascreen.streaming import jobs as S
    from mutascreen.streaming.batches import BatchTable

    root = out or fresh_folder(spark, "stream-stats")
    stream = _stream_of(spark, tables_dir, C.RESPONSES, C.RESPONSES_REQUIRED)
    table = BatchTable(spark, f"{root}/table", S.level_stats_partials_schema(spark), add_up=True)
    _run(S.start_level_stats(stream, load_ligands(spark, tables_dir), load_pages(spark, tables_dir),
                             selected_mutations(spark, tables_dir), table, f"{root}/checkpoint"))
    return S.level_stats_from_partials(table.read())


def streaming_current_matrix(spark, tables_dir, out: str | None = None):
    """Apply arriving matrix files to the current matrix."""
    from mutascreen.session import fresh_folder
    from mutascreen.streaming import jobs as S
    from mutascreen.streaming.batches import BatchTable

    root = out or fresh_folder(spark, "stream-matrix")
    stream = _stream_of(spark, tables_dir, C.MATRIX_LINES, C.MATRIX_LINES_REQUIRED)
    lines_schema = load_matrix_lines(spark, tables_dir).select("file_name", "released_at", "line_no", "line").schema
    kept = BatchTable(spark, f"{root}/table", lines_schema)
    _run(S.start_current_matrix(stream, kept, f"{root}/checkpoint"))
    return S.current_matrix_cells(kept.read())
