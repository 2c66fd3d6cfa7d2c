import datetime as dt

import pytest
from pyarrow import fs
from pyspark.errors import PythonException

from lakeline.sources import workbook as wb
from tests.xlsx_builder import workbook

HEADER = ["EEID", "Full Name", "Age", "Hire Date", "Bonus %", "Exit Date"]
SCHEMA = "EEID STRING, FullName STRING, Age INT, HireDate STRING, Bonus FLOAT, ExitDate STRING"

# Made-up employee rows for the test.
ROWS = [
    ["E1", "Ana Díaz", 41, dt.datetime(2020, 1, 2), 0.15, None],  # trailing blank date
    ["E2", None, 1.5, "03/04/2019", None, dt.datetime(2021, 5, 6)],  # blank mid-row, text date
    ["E2", "Bo Li", None, None, 0, None],  # repeated id kept
]


@pytest.fixture()
def files(spark):
    books = [
        ("/l/a.xlsx", workbook([[HEADER] + ROWS, [["other"], ["ignored"]]])),
        ("/l/b.xlsx", workbook([[HEADER] + ROWS[:1]], inline=True)),
        ("/l/c.xlsx", workbook([[HEADER]])),  # header only
    ]
    return spark.createDataFrame(books, "path STRING, content BINARY")


def test_typed_binding_by_position(files):
    rows = sorted(map(tuple, wb.read_workbooks(files, SCHEMA).collect()), key=str)
    first = ("E1", "Ana Díaz", 41, "2020-01-02 00:00:00", pytest.approx(0.15), None)
    assert rows.count(first) == 2
    assert ("E2", None, 1, "03/04/2019", None, "2021-05-06 00:00:00") in rows
    assert ("E2", "Bo Li", None, None, 0.0, None) in rows
    assert len(rows) == 4


def test_untyped_uses_clean_headers_and_text(files):
    out = wb.read_workbooks(files)
    assert out.columns == ["EEID", "FullName", "Age", "HireDate", "Bonus", "ExitDate"]
    assert set(out.dtypes) == {(c, "string") for c in out.columns}
    row = out.filter("EEID = 'E1'").first()
    assert (row.Age, row.HireDate, row.Bonus) == ("41", "2020-01-02 00:00:00", "0.15")


def test_header_names(files):
    got = sorted(map(tuple, wb.header_names(files).collect()))
    assert (2, "Full Name", "FullName") in got and (5, "Bonus %", "Bonus") in got
    assert len(got) == len(HEADER)


def test_clashing_headers_are_an_error(spark):
    bad = spark.createDataFrame([("/x.xlsx", workbook([[["A B", "AB%"], ["1", "2"]]]))], "path STRING, content BINARY")
    with pytest.raises(ValueError):
        wb.read_workbooks(bad)
    with pytest.raises(ValueError):
        wb.header_names(bad)


def test_too_wide_row_is_an_error(spark):
    wide = workbook([[["a"], ["1", "2"]]])
    df = spark.createDataFrame([("/w.xlsx", wide)], "path STRING, content BINARY")
    with pytest.raises(PythonException):
        wb.read_workbooks(df, "a STRING").collect()


def test_data_source_reads_a_folder_in_parallel(spark, tmp_path, files):
    for r in files.collect():
        (tmp_path / r.path.split("/")[-1]).write_bytes(r.content)
    wb.register(spark)
    df = spark.read.format("xlsx").schema(SCHEMA).option("path", str(tmp_path)).load()
    assert df.rdd.getNumPartitions() == 3
    assert df.count() == 4
    untyped = spark.read.format("xlsx").option("path", str(tmp_path / "*.xlsx")).load()
    assert untyped.columns[:2] == ["EEID", "FullName"]


def test_real_workbooks_typed_equals_untyped(spark, sf_small):
    files = spark.read.parquet(f"{sf_small}/workbook_files.parquet")
    typed = wb.read_workbooks(files, wb.EMPLOYEE_SCHEMA_DDL)
    untyped = wb.read_workbooks(files)
    assert typed.count() == untyped.count() > 0
    assert typed.select("EEID", "HireDate").exceptAll(untyped.select("EEID", "HireDate")).count() == 0


def test_first_sheet_is_first_in_workbook_order(spark):
    book = workbook([[["name"], ["part one"]], [["name"], ["listed first"]]], reverse_order=True)
    df = spark.createDataFrame([("/r.xlsx", book)], "path STRING, content BINARY")
    assert [r.name for r in wb.read_workbooks(df).collect()] == ["listed first"]


def test_audit_counts(files, spark, sf_small):
    got = {r.path: tuple(r)[1:] for r in wb.workbook_audit(files).collect()}
    # a.xlsx: 3 data rows; blanks within 6 header cells: row 1 has 1, row 2 has 2, row 3 has 3
    assert got == {"/l/a.xlsx": (6, 3, 6, False), "/l/b.xlsx": (6, 1, 1, False), "/l/c.xlsx": (6, 0, 0, True)}
    real = spark.read.parquet(f"{sf_small}/workbook_files.parquet")
    total = wb.workbook_audit(real).agg({"data_rows": "sum"}).first()[0]
    assert total == wb.read_workbooks(real, wb.EMPLOYEE_SCHEMA_DDL).count()


def test_long_integers_stay_exact_beside_blanks(spark):
    rows = [["Key", "Note"], ["9007199254740993", "a"], [None, "b"]]
    files = spark.createDataFrame([("/x.xlsx", workbook([rows]))], "path STRING, content BINARY")
    got = {r.Note: r.Key for r in wb.read_workbooks(files, "Key BIGINT, Note STRING").collect()}
    assert got == {"a": 9007199254740993, "b": None}


@pytest.mark.parametrize("dtype", ["INT", "FLOAT"])
@pytest.mark.parametrize("text", ["n/a", "nan"])
def test_unreadable_numbers_name_file_and_cell(spark, dtype, text):
    files = spark.createDataFrame([("/x.xlsx", workbook([[["Age"], [text]]]))], "path STRING, content BINARY")
    with pytest.raises(PythonException, match=r"/x.xlsx: data row 1, column 1 \(Age\)"):
        wb.read_workbooks(files, f"Age {dtype}").collect()


def test_headers_that_differ_in_case_or_are_blank_are_listed(spark):
    rows = [["Id", "ID", None, None, "Age"]]
    files = spark.createDataFrame([("/x.xlsx", workbook([rows]))], "path STRING, content BINARY")
    assert {r.clean_name for r in wb.header_names(files).collect()} >= {"Id", "ID", "Age"}


def test_data_source_checks_every_header(spark, tmp_path):
    for name, header in [("a", ["A B", "C"]), ("b", ["A B", "D"])]:
        (tmp_path / f"{name}.xlsx").write_bytes(workbook([[header, ["1", "2"]]]))
    wb.register(spark)
    assert spark.read.format("xlsx").schema("x STRING, y STRING").load(str(tmp_path)).count() == 2
    with pytest.raises(Exception, match="b.xlsx: headers"):
        spark.read.format("xlsx").load(str(tmp_path)).collect()


def open_vault(uri):
    """A store with a scheme of its own; ``vault://<folder>/<path>`` keeps its files in that folder."""
    scheme, path = uri.split("://")
    assert scheme == "vault"
    folder, _, inner = path.partition("!")
    return fs.SubTreeFileSystem(folder, fs.LocalFileSystem()), inner


def test_data_source_reads_other_stores(spark, tmp_path, files):
    (tmp_path / "hr" / "2024").mkdir(parents=True)
    for r in files.collect():
        (tmp_path / "hr" / "2024" / r.path.split("/")[-1]).write_bytes(r.content)
    wb.register(spark, open_vault)
    try:
        read = lambda inner: spark.read.format("xlsx").option("path", f"vault://{tmp_path}!{inner}")
        assert read("hr").schema(SCHEMA).load().count() == 4
        assert read("hr/*/a.xlsx").load().columns[1] == "FullName"
        assert read("hr/**/[ab].xlsx").schema(SCHEMA).load().count() == 4
    finally:
        wb.register(spark)


def test_listing_takes_files_folders_and_globs(tmp_path):
    for name in ("a.xlsx", "b/c.xlsx", "b/d/e.xlsx", "b/_f.xlsx", "b/g.txt"):
        (tmp_path / name).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / name).touch()
    listed = lambda path: [p.removeprefix(f"{tmp_path}/") for p in wb.list_workbooks(*wb.file_system(path))]
    assert listed(str(tmp_path)) == listed(f"file://{tmp_path}/") == ["a.xlsx", "b/c.xlsx", "b/d/e.xlsx"]
    assert listed(f"{tmp_path}/b/?.xlsx") == ["b/c.xlsx"] and listed(f"{tmp_path}/**/[!a].xlsx") == ["b/c.xlsx", "b/d/e.xlsx"]
    assert listed(f"{tmp_path}/a.xlsx") == ["a.xlsx"] and listed(f"{tmp_path}/none") == []


def test_object_store_paths_are_known():
    # Opening needs no connection yet.
    store, path = wb.file_system("gs://anonymous@landing/hr/a.xlsx")
    assert (store.type_name, path) == ("gcs", "landing/hr/a.xlsx")
