"""Price lines whose headers, widths or tickers are unusual."""

from __future__ import annotations

from tidemark.sources.prices import attach_headers, header_records, parse_lines, three_row_records


def _lines(spark, *lines):
    return spark.createDataFrame([("f.csv", i + 1, line) for i, line in enumerate(lines)], "file_name string, line_no long, line string")


def test_columns_past_the_sixteenth_are_read(spark):
    names = ",".join(["date", "ticker", *(f"x{i}" for i in range(15)), "close"])
    row = ",".join(["2024-08-01", "ABC", *["0"] * 15, "7.5"])
    assert header_records(_lines(spark, names, row)).first().close == "7.5"


def test_header_after_a_no_break_space_counts(spark):
    lines = _lines(spark, "date,ticker,value", "2024-08-01,AAA,1", "\u00a0Date,value,ticker", "2024-08-02,2,BBB")
    got = {r.line_no: (r.ticker, r.value) for r in header_records(lines).collect()}
    assert got == {2: ("AAA", "1"), 4: ("BBB", "2")}


def test_header_is_carried_over_blocks_of_lines(spark):
    lines = _lines(spark, "junk", "date,ticker", *[f"2024-08-{d:02d},T{d}" for d in range(1, 10)], "date,value", "2024-09-01,3")
    got = {r.line_no: r.names for r in attach_headers(parse_lines(lines), block_lines=3).collect()}
    assert got == {**{n: ["date", "ticker"] for n in range(3, 12)}, 13: ["date", "value"]}


def test_quotes_hold_commas_and_quotes(spark):
    row = parse_lines(_lines(spark, 'a, b ,"1,234","say ""x""",,"open, end')).first()
    assert row.cells == ["a", "b", "1,234", 'say "x"', "", "open, end"]


def test_every_ticker_of_a_three_row_export_has_its_prices(spark):
    lines = _lines(spark, "Price,Close,Close,Volume", "Ticker,AAA,BBB,BBB", "Date,,,", "2024-08-01,1,2,300")
    got = {r.ticker: (r.close, r.volume) for r in three_row_records(lines).collect()}
    assert got == {"AAA": ("1", None), "BBB": ("2", "300")}
