"""Acceptance rules of the text export parser."""

import random

import pytest

from ledgerwise.sources import ledger_text
from tests.support import bag, lines_df

# Made-up export lines covering each rule.
ACCEPT = [
    "0000101019 20210123 1 9.00",
    "\t 0000101019\t20210123  1 9",
    "0000101019 20210123 1 9.5 \r",
    "000000000000000000000000007 20240229 2 1.25",
]
REJECT = [
    "",
    "   \t ",
    "customer_id date quantity price",
    "0000101019 20210123 1",
    "0000101019 20210123 1 9.00 extra",
    "0000101019 20210230 1 9.00",
    "0000101019 20211301 1 9.00",
    "0000101019 20210123 １ 9.00",
    "0000101019 20210123 1 $9.00",
    "0000101019 20210123 -1 9.00",
    "0000101019 20210123 1 9.005",
    "99999999999999999999 20210123 1 9.00",
    "0000101019 20210123 1 9.00\u0085",
    "złoto 金 золото " * 50,
]


def test_accept_and_reject(spark):
    lines = lines_df(spark, ACCEPT + REJECT)
    accepted = {r.line_id for r in ledger_text.accepted_lines(lines).collect()}
    rejected = {r.line_id for r in ledger_text.rejected_lines(lines).collect()}
    assert accepted == set(range(1, len(ACCEPT) + 1))
    assert rejected == set(range(len(ACCEPT) + 1, len(ACCEPT) + len(REJECT) + 1))


def test_rejects_are_verbatim(spark):
    lines = lines_df(spark, REJECT)
    got = {r.line_no: r.line for r in ledger_text.rejected_lines(lines).collect()}
    assert got == {i + 1: text for i, text in enumerate(REJECT)}


def test_typed_values(spark):
    rows = {r.line_id: r for r in ledger_text.accepted_lines(lines_df(spark, ACCEPT)).collect()}
    assert rows[1].customer_id == 101019 and str(rows[2].price) == "9.00"
    assert str(rows[3].price) == "9.50" and rows[4].customer_id == 7


def test_ingest_writes_both_sides(spark, scratch):
    lines = lines_df(spark, ACCEPT + REJECT)
    result = ledger_text.ingest_ledger_text(lines, f"{scratch}/both")
    report = {r.side: r.lines for r in result.report.collect()}
    assert report == {"accepted": len(ACCEPT), "rejected": len(REJECT)}
    assert bag(result.accepted.collect()) == bag(ledger_text.accepted_lines(lines).collect())
    assert bag(result.rejected.collect()) == bag(ledger_text.rejected_lines(lines).collect())


def test_ingest_of_an_empty_or_one_sided_export(spark, scratch):
    for name, lines, want in (("none", [], (0, 0)), ("good", ACCEPT, (len(ACCEPT), 0)), ("bad", REJECT, (0, len(REJECT)))):
        result = ledger_text.ingest_ledger_text(lines_df(spark, lines), f"{scratch}/{name}")
        report = {r.side: r.lines for r in result.report.collect()}
        assert (report["accepted"], report["rejected"]) == want
        assert (result.accepted.count(), result.rejected.count()) == want


def test_read_raw_text_files_in_line_order(spark, scratch):
    from pathlib import Path

    folder = Path(scratch.replace("file:", "")) / "raw"
    folder.mkdir(parents=True)
    (folder / "a.txt").write_text("\n".join(["00003 19970115 2 30.00", "x", "00001 19970101 1 12.00"]) + "\n")
    (folder / "b.txt").write_text("00002 19970310 5 50.00\n")
    lines = ledger_text.read_ledger_text_files(spark, str(folder)).orderBy("file_name", "line_no").collect()
    assert [(r.file_name, r.line_no, r.line) for r in lines] == [
        ("a.txt", 1, "00003 19970115 2 30.00"),
        ("a.txt", 2, "x"),
        ("a.txt", 3, "00001 19970101 1 12.00"),
        ("b.txt", 1, "00002 19970310 5 50.00"),
    ]


def test_line_numbers_hold_however_files_are_split(spark, scratch):
    """Made-up files with every kind of line end, read in one block and in many small ones."""
    from pathlib import Path

    rng = random.Random(5)
    folder = Path(scratch.replace("file:", "")) / "raw"
    folder.mkdir(parents=True)
    want = []
    for name in ("a.txt", "b.txt"):
        lines = [rng.choice(["", "x" * rng.randrange(30), f"{rng.randrange(99)} 20210123 1 9.00"]) for _ in range(300)]
        (folder / name).write_bytes("".join(line + rng.choice(["\n", "\r\n"]) for line in lines).encode())
        want += [(name, i, line) for i, line in enumerate(lines, 1)]
    (folder / "c.txt").write_bytes("ą\rb\r\n\n\rlast".encode())
    want += [("c.txt", i, line) for i, line in enumerate(["ą", "b", "", "", "last"], 1)]
    size = "spark.sql.files.maxPartitionBytes"
    before = spark.conf.get(size)
    try:
        for block in (before, "101b"):
            spark.conf.set(size, block)
            read = ledger_text.read_ledger_text_files(spark, str(folder))
            assert sorted(map(tuple, read.collect())) == want
    finally:
        spark.conf.set(size, before)

    loaded = ledger_text.load_ledger_files(spark, str(folder), f"{scratch}/loaded")
    kept = {(r.file_name, r.line_no) for r in loaded.accepted.collect()}
    assert kept == {(name, i) for name, i, line in want if line.endswith(" 9.00")}
    assert sorted(map(tuple, loaded.rejected.collect())) == [w for w in want if w[:2] not in kept]
    report = {r.file_name: (r.accepted, r.rejected) for r in loaded.report.collect()}
    assert report["c.txt"] == (0, 5) and sum(map(sum, report.values())) == len(want)


def test_reject_reasons(spark):
    lines = lines_df(spark, ACCEPT + REJECT)
    got = {r.reason: r.lines for r in ledger_text.reject_reasons(lines).collect()}
    assert got == {
        "blank": 2,
        "header": 1,
        "field_count": 3,
        "bad_date": 2,
        "non_ascii_digit": 1,
        "currency_sign": 1,
        "bad_number": 4,
    }
    assert sum(got.values()) == len(REJECT)
