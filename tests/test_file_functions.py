"""User functions that read one file each."""

import pytest
from pyspark.sql import functions as F

from tests.landing_folder import folder
from tidepool.functions.headers import dot_names, unique_names
from tidepool.operators.parsers import FILE_FUNCTIONS, UnknownParser, file_function, parse_with
from tidepool.plans.landing import Landing
from tidepool.plans.replay_jobs import custom_parser
from tidepool.sources.delimited import parse_delimited, normalize_fields
from tidepool.sources.reports import parse_report


@pytest.fixture
def sections():
    """Made up for the test: each section of a file belongs to the import that its first line names."""

    @file_function("sections")
    def read(content, settings):
        parts = [part.split("\n") for part in content.decode().split("--\n")]
        return {lines[0]: [line.split(",") for line in lines[1:] if line] for lines in parts}

    yield "sections"
    del FILE_FUNCTIONS["sections"]


def test_one_file_gives_tables_to_several_imports(spark, tmp_path, sections):
    texts = ["gl_budget\na,a\n1,n/a\n2\n--\npo_lines\nb\n3\n", "unheard_of\na\n1\n", "gl_budget\n", "gl_budget\na\n", "po_lines\nb\n4\n"]
    landing = Landing(spark, folder(tmp_path, [(i, f"/data/inbound/finance/budget/budget_{i}.csv", i, t) for i, t in enumerate(texts)]))
    found = parse_with(sections, landing, landing.specs["gl_budget"], landing.matched(["gl_budget"])).collect()
    records = {(r.import_name, r.drop_id, r.record_no): (r.names, r.fields) for r in found if r.error is None}
    assert records == {
        ("gl_budget", 0, 1): (["a", "a.1"], ["1", None]), ("gl_budget", 0, 2): (["a", "a.1"], ["2"]),
        ("po_lines", 0, 1): (["b"], ["3"]), ("po_lines", 4, 1): (["b"], ["4"]),
    }
    errors = {r.drop_id: r.error for r in found if r.error is not None}
    assert errors == {1: "LookupError: no such import: unheard_of", 2: "IndexError: no header"}


def test_only_registered_functions_run(spark, sf0001):
    landing = Landing(spark, sf0001)
    with pytest.raises(UnknownParser):
        parse_with("os.system", landing, landing.specs["gl_budget"], landing.drops)


def test_header_names_are_made_unique_alike(spark):
    for names in (["a", "a", "a.1", "a"], ["", None, "b"], []):
        row = spark.range(1).select(dot_names(F.array(*[F.lit(n) for n in names]).cast("array<string>")).alias("names"))
        assert row.first().names == unique_names(names)


def test_configured_functions_read_what_the_column_readers_read(spark, sf001):
    landing = Landing(spark, sf001)
    keep = ["import_name", "drop_id"]
    report = landing.specs["headcount_report"].scraper
    expected = parse_report(landing.matched(["headcount_report"]), report["read_options"]["skiprows"], ";", "latin1", "END OF DATA", keep)
    fetched = parse_delimited(landing.matched(["bank_statements"]), keep=keep).withColumn("fields", normalize_fields(F.col("fields")))
    expected = expected.unionByName(fetched.select(*expected.columns))
    wanted = {(r.import_name, r.drop_id, r.record_no, name, r.fields[i] if i < len(r.fields) else None) for r in expected.collect() for i, name in enumerate(r.names)}
    renamed = landing.renames_map(["headcount_report", "bank_statements"])
    wanted = {(*w[:3], renamed[w[0]].get(w[3], w[3]), w[4]) for w in wanted}
    found = custom_parser(spark, sf001).collect()
    assert {r.error for r in found} == {None}
    assert {tuple(r)[:5] for r in found} == wanted and len(found) == len(wanted)
