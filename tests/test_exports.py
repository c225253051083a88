"""Raw CSV exports: encodings and lines that do not fit the header. All rows are made up for the test."""

from citewise.sources.exports import count_malformed_lines, read_exports

HEADER = "Ticket Number;Officer Last Name;Statute"


def test_latin_1_files_are_read_beside_utf_8_files(spark, tmp_path):
    text = f"{HEADER}\nE1;plain;39:4-97\nE2;Muñoz;39:4-98\n"
    (tmp_path / "old.csv").write_bytes(text.encode("latin-1"))
    (tmp_path / "new.csv").write_bytes(text.encode())
    rows = {(r.source_file, r.file_row): r.officer_last_name for r in read_exports(spark, str(tmp_path)).collect()}
    assert rows == {(f, n): name for f in ("old.csv", "new.csv") for n, name in ((2, "plain"), (3, "Muñoz"))}


def test_every_malformed_line_is_counted(spark, tmp_path):
    (tmp_path / "bad.csv").write_text(f"{HEADER}\nE1;a;b\nE2;a\nE3;a;b;c\n\nE4;a;b;c;d\n")
    (tmp_path / "good.csv").write_text(f"{HEADER}\nE5;a;b\n")
    assert [tuple(r) for r in count_malformed_lines(spark, str(tmp_path)).collect()] == [("bad.csv", 1, 2)]
    assert sorted(r.ticket_number for r in read_exports(spark, str(tmp_path)).collect()) == ["E1", "E2", "E5"]


def test_delimiters_within_quotes_are_found_without_looking_ahead(spark, tmp_path):
    # Made-up lines for the test: quoted delimiters, doubled quotes, empty fields and a quote without an end.
    lines = ["Ticket Number,Officer Id,Statute", '"a,b","say ""x""",', '"",,"c"', 'd"e,f,g']
    (tmp_path / "x.csv").write_text("\n".join(lines) + "\n")
    rows = read_exports(spark, str(tmp_path))
    got = [(r.ticket_number, r.officer_id, r.statute) for r in rows.orderBy("file_row").collect()]
    assert got == [("a,b", 'say "x"', None), ("", None, "c"), ('d"e', "f", "g")]
    assert "(?=" not in rows._jdf.queryExecution().optimizedPlan().toString()
