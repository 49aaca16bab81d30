"""Code-label extraction on invented lines of every shape the description file uses."""

from __future__ import annotations

from starloom.sources import labels

# Invented label file lines: blocks, comments, padding, doubled quotes, odd codes.
LINES = [
    "libname library 'somewhere' ;",
    "/* CIT - country codes */",
    "  value i94cntyl",
    "   100 =  'ALPHA'",
    "   169 =  'ST. OMER''S ISLES'",
    "   998 =  'OMEGA' ;",
    "",
    "/* PORT - three characters */",
    "  value $i94prtl",
    "   'ABC'\t=\t'CITY ONE, XA   '",
    "   '0BC'\t=\t'LEADING ZERO, XB'",
    "   'A.C' = 'DOTTED, XC'",
    "   'AB '\t=\t'TRAILING BLANK, XD  '",
    "   'ABC'\t=\t'CITY ONE RENAMED, XA'",
    ";",
    "   'ZZZ' = 'AFTER THE END'",
    "value i94model",
    "\t1 = 'Air'",
    "\t9 = 'Not reported' ;",
    "\t",
    "value i94addrl",
    "\t'QA'='QUARREN'",
    "\t'QB'='BELL';",
    "/* I94VISA - visa categories:",
    "   1 = Business",
    "   2 = Pleasure",
    "*/",
    "   3 = Hidden after comment",
    "run ;",
]


def _lines(spark):
    return spark.createDataFrame([(i + 1, l) for i, l in enumerate(LINES)], "line_no long, line string")


def test_code_labels_all_blocks(spark):
    rows = labels.code_labels(_lines(spark)).collect()
    by_block = {}
    for r in rows:
        by_block.setdefault(r["block"], []).append((r["code"], r["label"]))
    assert by_block["i94cntyl"] == [("100", "ALPHA"), ("169", "ST. OMER'S ISLES"), ("998", "OMEGA")]
    assert ("AB ", "TRAILING BLANK, XD") in by_block["$i94prtl"]
    assert len([c for c, _ in by_block["$i94prtl"] if c == "ABC"]) == 2
    assert by_block["i94model"] == [("1", "Air"), ("9", "Not reported")]
    assert by_block["i94addrl"] == [("QA", "QUARREN"), ("QB", "BELL")]
    assert ("1", "Business") in by_block["I94VISA"]


def test_dimensions(spark):
    lines = _lines(spark)
    ports = dict(labels.ports(lines).collect())
    assert ports == {"ABC": "CITY ONE RENAMED, XA", "0BC": "LEADING ZERO, XB", "A.C": "DOTTED, XC",
                     "AB ": "TRAILING BLANK, XD"}
    assert dict(labels.countries(lines).collect())[169] == "ST. OMER'S ISLES"
    assert dict(labels.modes(lines).collect()) == {1: "Air", 9: "Not reported"}
    assert dict(labels.visas(lines).collect()) == {1: "Business", 2: "Pleasure"}


def test_split_clean(spark):
    rows = {r["line_no"]: (r["code"], r["label"]) for r in labels.split_clean(_lines(spark)).collect()}
    assert rows[18] == ("1", "Air") and rows[19] == ("9", "Not reported")
    assert rows[25] == ("1", "Business")
    assert 28 not in rows


def test_read_label_file(spark, tmp_dir):
    path = f"{tmp_dir}/labels.sas"
    with open(path, "w", newline="") as fh:
        fh.write("\r\n".join(LINES) + "\r\n")
    lines = labels.read_label_file(spark, path)
    assert dict(labels.modes(lines).collect()) == {1: "Air", 9: "Not reported"}
    assert labels.ports(lines).count() == 4
