"""CSV and whole-text readers over small files the tests write themselves."""

import os

import pytest
from pyspark.sql import types as T

from mutascreen.plans.mutations import current_mutation_cells
from mutascreen.plans.responses import responses_raw
from mutascreen.sources.pages import read_documents
from mutascreen.sources.tables import InputSchemaError, read_csv_table, read_matrix_files

SCHEMA = {"depmap_id": T.StringType(), "auc": T.DoubleType(), "passed": T.BooleanType()}


def _write(folder, name, text):
    path = os.path.join(folder, name)
    with open(path, "w", newline="") as f:
        f.write(text)
    return path


def test_csv_missing_tokens_become_null_and_types_are_bound(spark, scratch):
    path = _write(scratch, "responses.csv",
                  'depmap_id,auc,passed,note\n'
                  'ACH-1,0.5,true,"a, quoted ""note"""\n'
                  'NA,NaN,,N/A\n'
                  'ACH-3,#N/A,false,"two\nlines"\n'
                  ',1e3,null,\n')
    rows = read_csv_table(spark, path, SCHEMA).collect()
    assert [r.asDict() for r in rows] == [
        {"depmap_id": "ACH-1", "auc": 0.5, "passed": True, "note": 'a, quoted "note"'},
        {"depmap_id": None, "auc": None, "passed": None, "note": None},
        {"depmap_id": "ACH-3", "auc": None, "passed": False, "note": "two\nlines"},
        {"depmap_id": None, "auc": 1000.0, "passed": None, "note": None},
    ]
    schema = read_csv_table(spark, path, SCHEMA).schema
    assert schema["auc"].dataType == T.DoubleType() and schema["note"].dataType == T.StringType()


def test_large_files_without_quoted_line_ends_are_shared_by_tasks(spark, scratch):
    lines = "".join(f'ACH-{k},0.5,true,"a, ""{k}"""\n' for k in range(20_000))
    plain = _write(scratch, "plain.csv", "depmap_id,auc,passed,note\n" + lines)
    broken = _write(scratch, "broken.csv", "depmap_id,auc,passed,note\n" + lines + 'ACH-0,1,true,"two\nlines"\n')
    spark.conf.set("spark.sql.files.maxPartitionBytes", "100k")
    try:
        assert read_csv_table(spark, plain, SCHEMA).rdd.getNumPartitions() > 3
        assert read_csv_table(spark, broken, SCHEMA).rdd.getNumPartitions() == 1
        assert read_csv_table(spark, plain, SCHEMA).count() == 20_000 and read_csv_table(spark, broken, SCHEMA).count() == 20_001
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")


def test_csv_without_a_declared_column_fails_before_work(spark, scratch):
    path = _write(scratch, "short.csv", "depmap_id,auc\nACH-1,0.5\n")
    with pytest.raises(InputSchemaError, match="passed"):
        read_csv_table(spark, path, SCHEMA)


def test_documents_are_read_whole_with_line_ends_normalised(spark, scratch):
    _write(scratch, "a.txt", "Heading\r\nitem one\r\nitem two (Brand)\r\n")
    _write(scratch, "b.txt", "old\rmac\rends\n\nblank line kept")
    rows = {os.path.basename(r.file_name): r.text for r in read_documents(spark, scratch).collect()}
    assert rows == {"a.txt": "Heading\nitem one\nitem two (Brand)\n",
                    "b.txt": "old\nmac\nends\n\nblank line kept"}


def test_matrix_files_become_cells(spark, scratch):
    _write(scratch, "damaging.csv", ",G1 (1),G2 (2)\r\nACH-1,0.0,2.0\r\nACH-2,,1.0\r\n")
    cells = current_mutation_cells(read_matrix_files(spark, scratch)).select("depmap_id", "variable", "value", "gene")
    assert sorted(map(tuple, cells.collect()), key=str) == [
        ("ACH-1", "G1 (1)", 0.0, "G1"), ("ACH-1", "G2 (2)", 2.0, "G2"),
        ("ACH-2", "G1 (1)", None, "G1"), ("ACH-2", "G2 (2)", 1.0, "G2")]


def test_response_file_with_a_dotted_column(spark, scratch):
    path = _write(scratch, "screen.csv", "ccle_name,target,disease.area,auc\nX_LUNG,T1,oncology,0.5\n")
    row = responses_raw(read_csv_table(spark, path, {"auc": T.DoubleType()})).first()
    assert row.asDict() == {"ccle_name": "X_LUNG", "targets": "T1", "disease_area": "oncology", "auc": 0.5, "tissue": "LUNG"}
