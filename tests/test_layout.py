"""Layout routing on small made-up files."""

from citewise.sources.layout import route_by_layout


def test_header_is_found_on_any_row(spark):
    files = {"late": (50, ["Ticket Number", "Officer Id"]), "early": (0, ["TYPE", " Count of TICKET_NUMBER", "Month_Year"]), "none": (0, [None, "OFFICER"])}
    rows = [(name, k, header if k == at else ["x", None]) for name, (at, header) in files.items() for k in range(60)]
    found = route_by_layout(spark.createDataFrame(rows, "file string, row_no int, cells array<string>")).collect()
    assert {tuple(r) for r in found} == {("late", "ETICKET", 50, 60), ("early", "SUMMARY", 0, 60), ("none", "COURT", None, 60)}
